"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import create_df
from tests.llm.brute_force import Corpus

# Synthetic edge cases: blank text, non-ASCII whitespace and case pairs, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "One two THREE four",
    "one  two\tthree\nfour",
    "non breaking and　wide\x85spaces \x1c\x1f stay",
    "İSTANBUL ÄÖÜ ΣΟΦΟΣ straße ǅ",
    "İstanbul äöü σοφος STRAßE ǅ",
    "😀 👩‍👩‍👧 中文没有空格 é ퟿￿\U0010ffff",
    "nul\0byte " * 30,
    "### $$$ <b> a|b 100% &&",
    "x" * 5000,
    "x" * 4999 + "y",
    "echo " * 300,
    "12345 67890",
]

# Names that operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """score kept n_words n_tokens contaminated n_removed n_dropped n_replaced
    component_id _found _key _record _rank given row digest size count mention a.b""".split()


def generate_vocabulary(
    size: int = 3000, alphabet: str = "abcdefghijklmnop", seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 10))) for _ in range(size)]


WORDS = generate_vocabulary()


def generate_passage(rng: random.Random, n_words: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choices(words, k=n_words))


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate random sentences with capitalization, full stops and stop words."""
    words = WORDS[:600] + "the of and to a in is that it with".split() * 20
    sentences = (
        generate_passage(rng, rng.randint(6, 18), words) for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split()
    for _ in range(count):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> Corpus:
    """Assign each text a unique random ID, which may be negative or exceed 32 bits."""
    ids = random.Random(seed).sample(range(-(2**40), 2**40), len(texts))
    return dict(zip(ids, texts))


def create_documents_df(
    spark: SparkSession, corpus: Corpus | list[tuple], parts: int = 3
) -> DataFrame:
    rows = list(corpus.items()) if isinstance(corpus, dict) else corpus
    return create_df(spark, rows, "doc_id long, text string").repartition(parts)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def load_corpus(data_dir: str) -> Corpus:
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
