"""One entry point per operator: each reads its tables from ``tables_dir`` and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trawl.llm import (collocations, decontamination, earlier_strings, language, language_model, line_templates, mixing,
                       near_copies, quality, repeated_passages, sharding, subwords, token_alignment)
from trawl.llm.storage import read_documents


def _tokenizer(folder: str | None, name: str) -> str:
    """The path of a vocabulary file, in the folder that TOKENIZER_DIR names unless another is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark, tables_dir, shards: int = 8):
    """Shard, slot and next shard of every document, by doc_id."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.number(sharding.assign(rows, "doc_id", shards), "doc_id")


def group_near_copies(spark, tables_dir):
    """SimHash fingerprint and group of every document."""
    found = near_copies.near_copies(read_documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def find_contamination(spark, tables_dir):
    """Benchmark passages in every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read_documents(spark, tables_dir, "benchmark"), out="hits")
    return found.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                        (F.col("hits.n_hit") > 0).alias("contaminated"))


def judge_quality(spark, tables_dir):
    """Quality counts and verdict of every document."""
    docs = read_documents(spark, tables_dir)
    judged = quality.judge(docs.select("doc_id", "text"), quality.references(docs))
    return judged.select("doc_id", "quality.*")


def mix_sources(spark, tables_dir):
    """Words that the training mix takes of every document."""
    taken = mixing.copies(mixing.mix_items(read_documents(spark, tables_dir)))
    return (taken.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def remove_earlier_repeats(spark, tables_dir):
    """Bytes of every document that no earlier document has within 50-byte strings."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = earlier_strings.remove_earlier_strings(docs)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "removal.n_removed",
                        F.size("removal.spans").cast("long").alias("n_spans"), F.sha2("removal.kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark, tables_dir):
    """Words of every document outside 35-word windows that occur anywhere else."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = repeated_passages.remove_repeated_passages(docs)
    return found.select("doc_id", "removal.n_words", "removal.n_removed", F.sha2("removal.kept", 256).alias("kept_sha256"))


def drop_repeated_lines(spark, tables_dir):
    """Lines of every document, and how many an earlier document's template makes superfluous."""
    found = line_templates.drop_repeated_templates(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def identify_language(spark, tables_dir):
    """Predicted language of every document; a quarter is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, tables_dir).withColumn("held_out", held_out)
    model = language.train(docs.where("not held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def score_documents(spark, tables_dir):
    """Log-probability of every document; a tenth is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_documents(spark, tables_dir).select("doc_id", "text", (~held_out).alias("training"))
    return language_model.score(docs, "training").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encode_subwords(spark, tables_dir, tokenizer_dir: str | None = None):
    """Piece ids of every document, and the text that they decode to."""
    model = _tokenizer(tokenizer_dir, "piece_bpe_32k.model")
    encoded = subwords.encode(read_documents(spark, tables_dir).select("doc_id", "text"), model)
    decoded = subwords.decode(encoded.select("doc_id", "ids"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def align_tokenizers(spark, tables_dir, tokenizer_dir: str | None = None):
    """Groups and links between the byte-level tokens and the SentencePiece tokens of every document."""
    files = [_tokenizer(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align(read_documents(spark, tables_dir).select("doc_id", "text"), *files).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = token_alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def find_collocations(spark, tables_dir):
    """The strongest phrases of each language."""
    return collocations.collocations(read_documents(spark, tables_dir).select("text", "lang"))
