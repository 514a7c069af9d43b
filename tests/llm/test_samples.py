"""Training samples stay bounded where rows are repeated, and sentences keep their places."""

from pyspark.sql import functions as F

from keyedflow.llm import language, toxicity


def test_repeated_rows_count_once_in_a_sample(spark):
    # Made-up rows: one document comes 3,000 times, with two different texts.
    rows = spark.range(3_400).select(F.greatest(F.lit(3_000), "id").alias("doc_id"), F.lit("x").alias("_label"),
                                     F.concat(F.lit("text "), (F.col("id") % 2).cast("string")).alias("text"))
    chosen = language.sample_rows(rows.select("doc_id", "_label"), "_label", 400)
    assert chosen.count() == chosen.distinct().count() <= 400
    texts = language.one_text(rows, chosen, "doc_id", "text")
    assert texts.count() == chosen.count()


def test_sentences_keep_their_places_after_letters_with_longer_lower_case(spark):
    model = toxicity.ToxicityModel({"zugg": 9.0}, -5.0, 0.001)  # made-up sign of toxicity
    text = "İİİİ a b. İ Zugga b. c d."
    found = spark.createDataFrame([(text,)], "text string").select(toxicity.score_toxicity(model).alias("p")).first()["p"]
    assert ["Zugga" in text[s["start"]:s["end"]] for s in found["sentences"]] == [True]
    assert "c d" not in text[found["sentences"][0]["start"]:found["sentences"][0]["end"]]
