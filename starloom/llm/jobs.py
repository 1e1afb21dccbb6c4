"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Tables are read from ``<folder>/<name>.parquet``: ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import exact_dedup, language_model, mixing, near_dedup, packing, quality, repeated_passages, subwords, surrogates, toxicity, warc

#: Weights of the mix by domain and by domain and language; what isn't named weighs 1.
MIX_WEIGHTS = {("domain0",): 4.0, ("domain1",): 2.0, ("domain0", "en"): 3.0, ("domain1", "en"): 2.0}
SOURCES_PER_DOMAIN = 5
#: Session setting that holds the secret key of surrogates; without it each run draws a key of its own.
SURROGATE_KEY = "spark.starloom.surrogates.key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    classifier = toxicity.train(docs, _table(spark, folder, "labels").where(_remainder(5) != 0))
    scored = toxicity.with_toxicity(docs, classifier, score="score")
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the outlier verdict of every document."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    packed = packing.pack(_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by domain, language and source; sources are numbered, and five in a row are a domain."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1).try_cast("int")
    domain = F.concat(F.lit("domain"), F.coalesce(F.floor(number / SOURCES_PER_DOMAIN), F.lit(-1)).cast("string"))
    return mixing.mix(docs, [domain, F.col("lang"), F.col("source")], MIX_WEIGHTS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for the mix; one taken in two epochs appears twice."""
    return mix_sources(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles at a similarity of 0.8."""
    return near_dedup.similar_documents(_table(spark, folder, "documents"), size=4)


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced."""
    key = spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(16)
    return surrogates.replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), key)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts but for white space, and which of them stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from all but the held-out seventh."""
    scored = language_model.score_texts(_table(spark, folder, "documents"), _remainder(7) != 2)
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the rest."""
    return repeated_passages.repeated_passages_report(_table(spark, folder, "documents"))


def subword_round_trip(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number and checksum of each document's SentencePiece ids, and a checksum of the text they decode to."""
    loaded = subwords.SubwordModel(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = subwords.encode(_table(spark, folder, "documents").select("doc_id", "text"), loaded)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    decoded = subwords.decode(encoded.select("doc_id", "ids"), loaded)
    text = F.col("text").cast("binary")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2(text, 256).alias("decoded_sha256"))
