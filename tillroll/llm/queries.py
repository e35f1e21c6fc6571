"""The operators applied to whole landed tables, with the settings for production.

Each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
import secrets as random_source

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import embeddings, markov, mixing, pieces, pseudonyms, quality, secrets, sharding, simhash, token_counts, vector_codes, whitening
from tillroll.llm.frames import stored

SHARDS = [f"shard-{n:03}" for n in range(128)]
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    sizes = stored(mixing.text_sizes(table(spark, data_dir, "documents")), "mix-sizes")
    copies = mixing.draw_copies(sizes)
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, as kind:start:end, and a digest of the base kinds."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind in secrets.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's near-duplicates within its label, and whether it stays."""
    return embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(table(spark, data_dir, "documents").select("doc_id", "source"), "doc_id", SHARDS).select("doc_id", "shard")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for each document."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Without ``key``, one is drawn for this run and kept nowhere, so values are
    linked within the result but can't be turned back."""
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents"), key or random_source.token_bytes(32))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """How many pieces each document has, and digests of their ids and of what they decode to.

    ``model_file`` defaults to the BPE model in the folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = pieces.encode_pieces(table(spark, data_dir, "documents"), model_file, decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a model learned from nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    return markov.score_documents(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the 32 largest principal components, one row per component.

    ``deviation`` is null where it exceeds a long."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"), components=32, grid=64, offset=1_000_000)
    by_component = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "along"))
    return by_component.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("along.whitened").alias("whitened"), F.col("along.explained").alias("explained"), "identity_error",
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code, its error and that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books and books.digest()).cast("string").alias("codebooks_sha256")
    )


def token_counted_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's tokens, whether they exceed 1024, and how many characters fit that limit.

    ``tokenizer_file`` defaults to the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file, budgets=(TOKEN_LIMIT,))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), F.col("fitting")[0].alias("fitting_chars"))
