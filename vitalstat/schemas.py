"""Declared schemas of the survey tables, in file order.

CSV inputs are bound to these schemas by position, so the order of the fields matters.
"""

from pyspark.sql import types as T

DEMOGRAPHIC = T.StructType([
    T.StructField("seqn", T.LongType()),
    T.StructField("family_members", T.IntegerType()),
    T.StructField("location", T.IntegerType()),
    T.StructField("income", T.IntegerType()),
    T.StructField("insurance_amount", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
])

MEDICATIONS = T.StructType([
    T.StructField("seqn", T.StringType()),
    T.StructField("medicine_count", T.IntegerType()),
    T.StructField("drug_names", T.StringType()),
])

QUESTIONNAIRE = T.StructType([
    T.StructField("seqn", T.StringType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("milk_diet", T.IntegerType()),
    T.StructField("junk_food_frequency", T.IntegerType()),
])

DIET = T.StructType([
    T.StructField("seqn", T.StringType()),
    T.StructField("carbohydrates", T.DoubleType()),
    T.StructField("sugar", T.DoubleType()),
    T.StructField("calcium", T.DoubleType()),
    T.StructField("water_intake", T.DoubleType()),
])

SIDE_EFFECTS = T.StructType([
    T.StructField("drug_name", T.StringType()),
    T.StructField("side_effects", T.StringType()),
])

AGE_RANGES = T.StructType([
    T.StructField("age_range", T.StringType()),
    T.StructField("min_age", T.IntegerType()),
    T.StructField("max_age", T.IntegerType()),
])

DEMOGRAPHIC_FEED = T.StructType(DEMOGRAPHIC.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("interviewed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

BY_TABLE = {
    "demographic": DEMOGRAPHIC,
    "medications": MEDICATIONS,
    "questionnaire": QUESTIONNAIRE,
    "diet": DIET,
    "side_effects": SIDE_EFFECTS,
    "age_ranges": AGE_RANGES,
    "demographic_feed": DEMOGRAPHIC_FEED,
}

NUTRIENTS = ("carbohydrates", "sugar", "calcium", "water_intake")

# Survey regions reported as separate columns in the cross-tabulations.
LOCATIONS = (1, 2, 3, 4, 5)
