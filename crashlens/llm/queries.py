"""The corpus operators applied to a folder of tables, one function for each job.

Every function takes (spark, base_dir), reads whole tables from ``base_dir``
and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    exact_dedup,
    fill_middle,
    mixing,
    near_dedup,
    neighbours,
    packing,
    repeated_text,
    secret_scan,
    set_join,
    sharding,
    toxicity,
    url_filter,
    vector_codes,
)
from crashlens.llm.storage import read_table, written

SHARDS = 16
SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 512
END_OF_TEXT = 1


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document into one of 16 shards with near equal bytes, tokens and rows."""
    loads = sharding.text_loads(read_table(spark, base_dir, "documents"), tokenizer_file())
    placed = sharding.assign_shards(loads, SHARDS)
    numbered = sharding.number_rows(placed, "shard", "id", "sharded_documents")
    return numbered.select(
        F.col("id").alias("doc_id"),
        F.col("bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Say for every document which copy of its text stays, and how many copies there are."""
    return exact_dedup.copy_groups(read_table(spark, base_dir, "documents"))


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; every token bears loss."""
    return packed_pieces(read_table(spark, base_dir, "documents"))


def packed_pieces(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack documents; ``with_ids`` adds each piece's token ids."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_TEXT)
    pieces = written((pieces if with_ids else pieces.drop("ids")).withColumn("loss", F.col("length")), "token_pieces")
    slots = packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS, SEQUENCE_SEGMENTS, SEQUENCE_TOKENS)
    packed = slots.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    if with_ids:
        ids = pieces.select(F.col("doc_id").alias("doc"), F.col("start").alias("at"), F.col("ids_crc32").alias("crc"), "ids")
        same_piece = F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("start") == F.col("at")) & (F.col("ids_crc32") == F.col("crc"))
        packed = packed.join(ids.distinct(), same_piece).drop("doc", "at", "crc")
    return packed


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose 3-word shingles overlap by 85 % or more; the smallest id stays."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), words=3, percent=85)


def labelled_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, text, toxic) of the labelled documents that are not held out for evaluation."""
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.TRAINING_TEXTS).select("doc_id", "toxic")
    texts = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return texts.join(F.broadcast(sample), "doc_id").select(F.col("doc_id").alias("id"), "text", "toxic")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels not held out."""
    scored = toxicity.toxicity_scores(read_table(spark, base_dir, "documents"), labelled_texts(spark, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every random-looking or named value in the documents, and whether it is a secret.

    The value itself is given as a digest, so the result can be shared.
    """
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "position", "offset", F.length("finding").alias("length"), F.sha2("finding", 256).alias("finding_sha256"),
        "probability", "secret",
    )


#: Host, path and verdict of the crawl's rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the crawl's rules and by its aliases."""
    pages = read_table(spark, base_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.page_links(pages))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every 100-byte string that also starts earlier, and give a digest of what remains."""
    cut = repeated_text.remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_filling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange every document for filling in its middle, with digests of the output and of the text rebuilt from it."""
    moved = fill_middle.fill_in_middle(read_table(spark, base_dir, "documents"))
    rebuilt = fill_middle.restored_text(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(rebuilt, 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles overlap by 85 % or more."""
    return set_join.similar_documents(read_table(spark, base_dir, "documents"), words=4, percent=85)


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every embedding in eight bytes, with the error that this brings."""
    return vector_codes.compress_vectors(read_table(spark, base_dir, "embeddings"))
