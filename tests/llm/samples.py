"""Small test corpora. All texts here are synthetic, including credentials and addresses."""

import random
import struct

from pyspark.sql.functions import length, lit

from chalkline.sources.literals import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "a\x00b \x1c \x85 no\xa0break \u2003 wide\u3000space",
    "İSTANBUL ΟΔΟΣ ǅ ß ﬁ K e\u0301 한국어 \u1112\u1161\u11ab 漢字 😀👩\u200d💻 \U0010ffff",
    "it's  we'll  'd ''s x'S\n's 12'3 ١٢٣ ½",
    "a  <|endoftext|>  b<|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n \nsame line\r\n \n",
    "z" * 20_000,
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate random sentences from a small synthetic vocabulary."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or ni pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in words)


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Build (ID, text) rows, adding edge cases, a very long text, a duplicate and a null ID."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, f"{generate_prose(0, 40_000)} {texts[0]}"])
    )
    return [*rows, rows[0], (None, texts[0])]


def documents(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame with extra columns that collide with operator-internal names."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    colliding_columns = "words word spans found trusted toxic node parent row place ids origin score _key"
    return df.withColumns(
        dict.fromkeys(colliding_columns.split(), lit(None).cast("string"))
    )


def write_corpus(spark, output_dir, rows, labels=()) -> str:
    """Write the documents and labels as Parquet and return the directory path."""
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    documents(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = create_small_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def read_sample_rows(spark, sample_dir) -> list[tuple]:
    """Return the sample corpus as sorted ``(doc_id, text)`` tuples."""
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return sorted(map(tuple, docs.select("doc_id", "text").collect()))


def packed(ids) -> bytes:
    """Serialize the IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
