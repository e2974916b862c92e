import tracemalloc

import numpy as np
import pyarrow as pa

from vitalstat.llm import language

# Made up for the test: texts in two invented languages.
ROWS = [("xa", "river stone window paper"), ("xa", "garden table winter"), ("xb", "fluss stein fenster papier"),
        ("xb", "garten tisch zwischen"), (None, "no language"), ("xb", None), ("xc", "12 %")]


def test_average_of_all_texts(spark):
    df = spark.createDataFrame(ROWS, "lang string, text string")
    model = language.average(df)
    assert model.languages == ["xa", "xb"]
    found = df.select("lang", language.identify(model)["lang"].alias("found")).collect()
    assert [r["found"] for r in found if r["lang"] in ("xa", "xb")] == ["xa", "xa", "xb", "xb", "und"]


def test_average_without_texts(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert language.average(df).languages == []


def test_many_texts_need_no_more_memory_than_a_few():
    model = language.LanguageModel(np.ones(language.FEATURES, np.float32), np.ones((2, language.FEATURES), np.float32),
                                   ["xa", "xb"], np.zeros(64))
    list(language._counts(pa.array(["a"])))  # loads what is only loaded once
    tracemalloc.start()
    try:
        for counts in language._counts(pa.array(["river stone window"] * 1000)):
            model.nearest(counts)
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
