import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, blanks, repeated rows, a long text and clashing column names."""
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    rows = [(1, "the cat sat on the mat", "en"), (1, "the cat sat on the mat", "en"),
            (None, "no id here at all", None), (3, None, "en"), (4, "", None), (5, " \n\t ", "fr"),
            (6, long, "en"), (7, "123 456\n\n789", None), (8, "the cat sat on the mat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clash = ["source", "n_chars", "key", "rank", "fp", "words", "block_rows", "slot_", "count"]
    return docs.withColumns({c: F.lit("x") for c in clash}).cache()
