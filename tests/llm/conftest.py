import os

import pytest

from adlens.session import local_session

TEXT_SCHEMA = "doc_id long, text string, source string, words string, start int"


@pytest.fixture(scope="session")
def spark():
    return local_session("adlens-text-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts: NULL, empty, white space only, one word, very long, repeated and near-repeated."""
    base = " ".join(f"word{i % 97}x{i % 13}" for i in range(160))
    near = base.replace("word5x5", "other")
    period = "abc def " * 300
    texts = [None, "", " \t\n", "single", "Single", base, base, near, "intro " + base + " outro", base[:700], "é" * 500, "é" * 500,
             period, "x" * 5_000, " ".join(f"t{i}" for i in range(6_000)), "two words", "TWO words", "a b c"]
    rows = [(i * 3 + 1, t, [None, "b", "a", "Z"][i % 4], "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXT_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], TEXT_SCHEMA)


@pytest.fixture()
def no_broadcast(spark):
    """Tables are joined as if they were large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)
