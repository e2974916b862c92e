"""Decontamination, languages, BPE, pseudonyms, licences, chat windows and WARC on made-up rows."""

import os
import random
import time
from collections import Counter
from datetime import UTC, datetime

import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitalstat.llm import bpe, chat, decontamination, language, licenses, pseudonyms, simhash, texts, warc
from vitalstat.llm.license_templates import TEMPLATES

DOCS = "doc_id long, text string, words string, hash int"


def docs_frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)


def test_benchmark_items_are_found_by_share_of_shingles(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(3000)]
    items = [(i, rng.choices(words, k=n)) for i, n in enumerate([5, 6, 9, 14, 30, 31, 60, 200, 0, 3])]
    docs = []
    for n in range(80):
        text = rng.choices(words, k=rng.randint(0, 400))
        _, item = rng.choice(items)
        part = list(item)
        for _ in range(rng.randint(0, 3)):
            if part:
                part[rng.randrange(len(part))] = "changed"
        docs.append((n, " ".join(text + part + text[:50]).title() + "."))
    docs += [(80, None), (81, ""), (None, docs[0][1]), (3, docs[3][1])]

    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    want = {}
    for doc_id, text in docs:
        for item_id, item in items:
            own = shingles(" ".join(item))
            if doc_id is not None and own and len(own & shingles(text)) >= 0.8 * len(own):
                want[doc_id, item_id] = len(own & shingles(text)) / len(own)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(99, None)], "item_id long, text string")
    got = {(r[0], r[1]): r[2] for r in decontamination.find_contained_items(docs_frame(spark, docs), table).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want) and len(want) > 20
    clean = decontamination.without_contained_items(docs_frame(spark, docs), table)
    assert clean.columns == ["doc_id", "text", "words", "hash"]
    assert not {r["doc_id"] for r in clean.collect()} & {k[0] for k in want}


def test_only_the_texts_at_fault_are_dropped(spark):
    rng = random.Random(8)
    first, second, third, fourth = (" ".join(f"w{rng.randrange(9999)}" for _ in range(300)) for _ in range(4))
    near = first.upper()  # the same shingles, but another text
    docs = docs_frame(spark, [(1, first), (2, near), (2, second), (None, second.upper()), (None, third), (3, fourth)])
    kept = corpus_pipeline.distinct_contents(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r[0], r[1]) for r in kept.collect()} == {(1, first), (2, second), (None, third), (3, fourth)}
    items = spark.createDataFrame([(1, " ".join(third.split()[50:90])), (2, first)], "item_id long, text string")
    docs = docs_frame(spark, [(1, first), (1, second), (None, third), (None, fourth), (4, None)])
    clean = decontamination.without_contained_items(docs, items)
    assert {(r[0], r[1]) for r in clean.collect()} == {(1, second), (None, fourth), (4, None)}


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train(docs.where(~language.held_out()))
    found = docs.where(language.held_out()).select("lang", language.identify(model).alias("found"))
    right = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = docs_frame(spark, [(1, None), (2, ""), (3, "12 ### 3"), (4, "Съешь же ещё этих булок да чаю. " * 40)])
    got = {r["doc_id"]: r["f"] for r in odd.select("doc_id", language.identify(model).alias("f")).collect()}
    assert all(tuple(got[i]) == ("und", 0.0, False) for i in (1, 2, 3)) and got[4]["rejected"]
    none = language.train(docs.where("false"))
    assert odd.select(language.identify(none)["lang"]).distinct().collect()[0][0] == "und"


def test_short_texts_in_unknown_languages_are_rejected(spark, data_root):
    foreign = ["Съешь же ещё этих мягких французских булок да выпей чаю, а потом расскажи мне обо всём, что было вчера.",
               "Вчера вечером мы долго говорили о книгах, которые недавно прочитали, и о погоде, и о том, куда поехать летом."]
    for size in ("sf0.001", "sf0.01"):
        docs = spark.read.parquet(os.path.join(data_root, size, "documents.parquet"))
        model = language.train(docs.where(~language.held_out()))
        short = docs.where(language.held_out()).select("doc_id", F.explode(F.array(
            *(F.substring("text", 200, n) for n in (20, 60, 120, 250)))).alias("text"))
        assert short.where(language.identify(model)["rejected"]).count() == 0
        odd = docs_frame(spark, enumerate(foreign))
        assert odd.where(language.identify(model)["rejected"]).count() == 2


def test_languages_with_many_copies_are_learnt(spark):
    # Made-up texts: two languages of which one has few texts, each of them thousands of times.
    rare = ["le chat noir dort sur la chaise", "nous irons demain au marché"]
    rows = [("fr", t) for t in rare for _ in range(4000)] + [("en", f"the house number {i} is old") for i in range(400)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string").repartition(4), per_language=3, clusters=3)
    assert Counter(model.languages) == {"en": 3, "fr": 2}


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    rng = random.Random(2)
    letters = [chr(i) for i in [*range(0, 0x250), *range(0x370, 0x400), 0x301, 0x3042, 0x1F600]]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(1500)]
    texts += ["", None, "a" * 3000, "qz" * 200, "don't 'll ΑΣ", "<|endoftext|>a <|startoftext|>", "<|endoftext"]
    texts += ["".join(rng.choices("abcdegqzinth", k=200)) for _ in range(50)]
    library = Tokenizer.from_file(bpe.vocabulary_file())
    got = bpe.encode_and_decode(docs_frame(spark, enumerate(texts)), bpe.vocabulary_file()).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data: a valid and an invalid card number, addresses, dates, a phone number.
    docs = [(1, "card 4539578763621486, from 192.168.0.1 on 1984-02-29"), (2, "4539578763621486 29.02.1984"),
            (3, "4539578763621487 999.1.1.1 2023-02-30"), (4, None), (5, ""), (6, "Bob.7@mail.example +1 (017) 555-7713.")]
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs_frame(spark, docs), "key").collect()}
    first = {r["kind"]: r["pseudonym"] for r in got[1]["replaced"]}
    second = {r["kind"]: r["pseudonym"] for r in got[2]["replaced"]}
    assert first.keys() == {"card_number", "ip_address", "date"} and first["card_number"] == second["card_number"]
    assert ".".join(reversed(first["date"].split("-"))) == second["date"] and first["date"].startswith("19")
    assert "4539578763621486" not in got[1]["text"] + got[2]["text"]
    assert got[3]["text"] == docs[2][1] and got[4]["text"] is None and got[5]["text"] == ""
    assert [r["kind"] for r in got[6]["replaced"]] == ["email", "phone_number"]
    assert got[6]["text"].endswith(".") and "@mail.example +1 (" in got[6]["text"] and "555-7713" not in got[6]["text"]


def test_pseudonyms_are_one_to_one(spark):
    days = spark.range(3000).select("id", F.date_format(F.date_add(F.lit("2000-01-01"), F.col("id").cast("int")),
                                                        "yyyy-MM-dd").alias("text")).withColumnRenamed("id", "doc_id")
    texts = pseudonyms.pseudonymise(days, "key").select("text")
    assert texts.distinct().count() == 3000
    assert texts.where(~F.col("text").between("2000-01-01", "2099-12-31")).count() == 0


def test_slash_dates_are_replaced_in_both_orders(spark):
    day = F.date_add(F.lit("1900-01-01"), F.col("id").cast("int"))
    late = spark.range(73049).where(F.dayofmonth(day) > 12).select(
        F.col("id").alias("doc_id"), F.date_format(day, "dd/MM/yyyy").alias("text"), F.year(day).alias("year"))
    new = pseudonyms.pseudonymise(late, "key").select("doc_id", F.col("text").alias("new"), F.size("replaced").alias("n"))
    same_century = F.substring("text", 7, 2) == F.substring("new", 7, 2)
    valid = F.try_to_timestamp("new", F.lit("dd/MM/yyyy")).isNotNull() & (F.substring("new", 1, 2) > "12")
    got = late.join(new, "doc_id").agg(F.count("*"), F.countDistinct("new"), F.sum("n"), F.count_if(same_century & valid),
                                       F.count_if(F.col("text") == F.col("new"))).first()
    assert got[:4] == (44249,) * 4 and got[4] < 20
    docs = [(1, "né le 25/12/1990, 12/25/1990"), (2, "31/02/1990 25/13/1990")]  # made-up dates
    texts = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(docs_frame(spark, docs), "key").collect()}
    assert "25/12/1990" not in texts[1] and "12/25/1990" not in texts[1] and texts[2] == docs[1][1]


def test_licenses_are_found_with_changed_words(spark):
    changed = TEMPLATES["MIT"].replace("Software", "Program", 1).upper()
    docs = [(1, "before " + changed + " after"), (2, "x\nLicensed under CC BY-NC 4.0.\ny\nLicensed under CC BY-NC 4.0."),
            (3, "permission to publish software without limitation"), (4, None), (5, "")]
    got = licenses.find_licenses(docs_frame(spark, docs)).collect()
    assert Counter((r["doc_id"], r["license"]) for r in got) == {(1, "MIT"): 1, (2, "CC-BY-NC-4.0 notice"): 2}
    assert {docs[1][1][r["start"]:r["end"]] for r in got if r["doc_id"] == 2} == {"Licensed under CC BY-NC 4.0"}


def test_licenses_with_similar_wording_are_told_apart(spark):
    lines = {
        "Released under the BSD License": "BSD notice", "Released under the MIT License": "MIT notice",
        "Licensed under the BSD 3-Clause License": "BSD-3-Clause notice", "Released under the Artistic License": None,
        "licensed under the GNU General Public License, version 2. 3 files": "GPL-2.0 notice",
        "licensed under the GNU General Public License version 3": "GPL-3.0 notice",
        "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1 notice",
        "Licensed under the Apache License 2.0": "Apache-2.0 notice", "Licensed under the Apache License, Version 1.1": None,
        "Licensed under the Mozilla Public License 2.0": "MPL-2.0 notice",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0 notice", "Licensed under CC BY 4.0": "CC-BY-4.0 notice",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0 notice", "Licensed under CC BY 3.0": None}
    lines |= {text.replace("{", "").replace("}", ""): name for name, text in TEMPLATES.items()}
    docs = list(enumerate(f"some words before\n{line}.\nand some after" for line in lines))
    got = licenses.find_licenses(docs_frame(spark, docs)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, n) for i, n in enumerate(lines.values()) if n]


def test_patience_alignment_keeps_order():
    pairs = licenses.align("x a b c d y e".split(), "a c b d z e".split())
    assert pairs == sorted(pairs) and len(pairs) >= 4 and [b for _, b in pairs] == sorted(b for _, b in pairs)


def test_chat_windows_hold_every_turn_once(spark):
    # Made-up conversations, some with texts that look like control strings.
    rng = random.Random(4)
    turns = [(1, 0, "system", "be brief")]
    for conv in (1, 2, None):
        turns += [(conv, n, ("user", "assistant")[n % 2], rng.choice(
            ["<|end|>", "<\\|turn|> <\\\\|x|>", "word " * rng.randint(1, 30), "", None])) for n in range(1, 40)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, budget=60, history=2).orderBy("conv_id", "window").collect()
    for conv in (1, 2, None):
        own = [w for w in windows if w["conv_id"] == conv]
        read = [t for w in own for t in chat.read_turns(w["formatted"])[w["repeated"]:]]
        assert read == [(r, t or "") for c, _, r, t in turns if c == conv]
        said = [chat.unescape(w["formatted"][s["start"]:s["end"]]) for w in own for s in w["loss"]]
        assert said == [t or "" for c, _, r, t in turns if c == conv and r == "assistant"]
        assert all(w["n_tokens"] <= 60 for w in own) and len(own) > 2
    assert all(chat.read_turns(w["formatted"])[0] == ("system", "be brief") for w in windows if w["conv_id"] == 1)
    assert chat.summarise_windows(chat.format_conversations(table.where("false"))).count() == 0


def test_warc_records_are_linked(spark):
    # A made-up page and a response without any content.
    page = "<html lang=en><title>A &amp; B</title><script>no()</script><p>one<br>two &lt;3</p></html>"
    responses = spark.createDataFrame([("<urn:uuid:1>", "http://a.example", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX: y", page),
                                       ("<urn:uuid:2>", None, None, None, None)],
                                      "record_id string, target_uri string, date string, http_headers string, body string")
    got = {(r["refers_to"], r["record_type"]): r for r in warc.derive_records(responses, datetime(2026, 5, 6, 7, 8, 9, tzinfo=UTC)).collect()}
    assert len(got) == 4
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text["block"] == "A & B\none\ntwo <3" and "WARC-Refers-To: <urn:uuid:1>" in text["header"]
    assert all("WARC-Date: 2026-05-06T07:08:09Z" in r["header"] for r in got.values())
    assert "source-date: 2026-01-01T00:00:00Z" in about["block"]
    assert f"conversion: {text['record_id']}" in about["block"] and "http-header: X: y" in about["block"]
    assert about["source_digest"] in about["block"] and got["<urn:uuid:2>", "conversion"]["block"] == ""


def test_open_tags_take_no_more_than_their_share_of_time():
    # Made up: pages of a megabyte whose tags never end.
    for piece in ("<p ", "<title", "<a b='", '<p "', "<", "<!-- ", "<p '\"", "<script "):
        start = time.perf_counter()
        warc.plain_text(piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - start < 10, piece
    assert warc.plain_text("a<b title='x>y'>c</b> <p class=it's>d < e") == "ac\nd < e"


def test_pages_are_not_given_headers_that_they_lack(spark):
    pages = spark.createDataFrame([(1, "http://a.example", "<p>x</p>"), (2, None, None)], "page_id long, url string, html string")
    records = warc.derive_records(warc.responses_of_pages(pages), datetime(2026, 1, 1, tzinfo=UTC)).collect()
    assert len(records) == 4 and not any("http-header" in r["block"] for r in records)
    empty = warc.derive_records(warc.responses_of_pages(pages.limit(0)), datetime(2026, 1, 1, tzinfo=UTC))
    assert empty.count() == 0


def test_windows_stay_within_the_budget(spark):
    # Made-up turns: a long system turn that does not fit beside every other one.
    sizes = [("system", 50), ("user", 30), ("assistant", 5), ("user", 9), ("assistant", 60), ("user", 3), ("assistant", 4)]
    turns = spark.createDataFrame([(1, i, role, "w " * n) for i, (role, n) in enumerate(sizes)],
                                  "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, budget=60).orderBy("window").collect()
    assert all(w["n_tokens"] <= 60 for w in windows)
    assert sum(len(w["loss"]) for w in windows) == 3
    assert any(w["repeated"] and chat.read_turns(w["formatted"])[0][0] == "system" for w in windows)


def test_long_texts_have_the_same_fingerprint_and_trigrams_in_pieces(monkeypatch):
    text = " ".join("".join(random.Random(i).choices("abcdé", k=1 + i % 9)) for i in range(3000))
    rows = pa.array([text, text + "  ", "y" * 5000 + " a b", "a b c"])

    def found():
        batch = pa.RecordBatch.from_arrays([pa.array(range(4), pa.int64()), rows], ["doc_id", "text"])
        prints = [b.column("fingerprint").to_pylist() for b in simhash._fingerprints(4, 42)(iter([batch]))]
        return sum(prints, []), np.concatenate(list(language._counts(rows)))

    whole = found()
    monkeypatch.setattr(simhash, "_BITS_SLICE", 500)
    monkeypatch.setattr(language, "SLICE_BYTES", 700)
    monkeypatch.setattr(language, "slices", lambda table: texts.slices(table, max_bytes=700))
    pieces = found()
    assert whole[0] == pieces[0] and (whole[1] == pieces[1]).all()
