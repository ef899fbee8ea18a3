"""The length gates at their limits, with lengths counted by hand."""

from pyspark.sql import functions as F

from pricewright.operators.curate import curate_items
from pricewright.operators.filters import min_chars_filter, min_tokens_filter
from pricewright.operators.tokens import default_tokenizer

ROW = "item_id long, title string, description array<string>, features array<string>, details string, price double, category string"


def test_content_must_be_longer_than_300_characters(spark):
    # n - 3 letters, a newline and two letters.
    rows = spark.createDataFrame([(n, "t", ["x" * (n - 3)], ["ab"], None, 5.0, "c") for n in (299, 300, 301)], ROW)
    lengths = min_chars_filter(rows).select("item_id", "content_length").collect()
    assert [tuple(r) for r in lengths] == [(301, 301)]


def test_text_must_have_more_than_150_tokens(spark):
    # One token for each short word.
    rows = spark.createDataFrame([(n, " ".join(["abc"] * n)) for n in (149, 150, 151)], "item_id long, text string")
    kept = min_tokens_filter(rows, default_tokenizer()).select("item_id", "n_tokens").collect()
    assert [tuple(r) for r in kept] == [(151, 151)]


def test_prompt_keeps_160_tokens_of_the_text(spark):
    # The title is the first token, then come n words.
    rows = spark.createDataFrame([(n, "abc", [" ".join(["abc"] * (n - 1))], [], None, 5.0, "c") for n in (150, 151, 160, 161)], ROW)
    items = {r.item_id: r for r in curate_items(rows).withColumn("words", F.size(F.split("prompt", "abc")) - 1).collect()}
    assert {n: r.include for n, r in items.items()} == {150: False, 151: True, 160: True, 161: True}
    assert [items[n].words for n in (151, 160, 161)] == [151, 160, 160]
