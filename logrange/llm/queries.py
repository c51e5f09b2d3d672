"""Ready corpus jobs over one folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.llm import bpe_backtrack, bpe_trie, cover_tree, licences, line_dedup, line_labels, packing
from logrange.llm import quality_neighbours, simhash, token_alignment, token_files, toxicity
from logrange.llm.frames import held_out, table
from logrange.llm.learning import labelled_texts
from logrange.llm.tokens import read_model, read_vocabulary, with_token_bytes
from logrange.session import new_work_dir

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
MULTILINGUAL_RANKS, PIECE_MODEL = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"


def token_suffix(token: int, width: int = 4) -> Column:
    """One token id in packed form, to append to others."""
    return F.lit(token.to_bytes(width, "little"))


def training_texts(spark: SparkSession, folder: str, label: str, docs: DataFrame | None = None) -> DataFrame:
    """Labelled texts to learn from: one document in five is kept out for measuring."""
    docs = table(spark, folder, "documents") if docs is None else docs
    return labelled_texts(docs, table(spark, folder, "labels"), "doc_id", "text", label, ~held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 from a score of 0.5 on."""
    model = toxicity.fit_toxicity(training_texts(spark, folder, "toxic"), "text", "label")
    scored = toxicity.score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_spread_lines(docs, min_sites=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; ``predicted`` is 1 from a score of 0.3 on."""
    model = quality_neighbours.fit_quality(training_texts(spark, folder, "quality"), "text", "label")
    scored = quality_neighbours.score_quality(table(spark, folder, "documents").select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels found in every document."""
    found = licences.scan_licences(table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return found.drop("detections")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return checksums of ids and text."""
    vocabulary = read_vocabulary(BYTE_VOCABULARY)
    encoded = bpe_trie.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), "text", vocabulary, keep_text=False)
    decoded = bpe_trie.decode_ids(encoded, "ids", vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether it is worth keeping."""
    field = line_labels.fit_line_field(training_texts(spark, folder, "quality"), "text", "label")
    return line_labels.judge_lines(table(spark, folder, "documents").select("doc_id", "text"), field, keep_text=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by 4-word shingles and 4 bits."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return cover_tree.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as a token file and read back where each one stands."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    work = new_work_dir(spark, "token-file")
    tokens = with_token_bytes(docs, "text", read_vocabulary(WORD_VOCABULARY), keep_text=False, width=2)
    tokens = tokens.select("doc_id", F.concat("tokens", token_suffix(1, width=2)).alias("tokens"))
    tokens.write.option("compression", "zstd").parquet(f"{work}/tokens")
    token_files.write_token_file(spark.read.parquet(f"{work}/tokens"), f"{work}/file", width=2)
    read = token_files.read_token_file(spark, f"{work}/file")
    n_tokens = (F.length("tokens") / 4).cast("long").alias("n_tokens")
    return read.select("doc_id", "start", n_tokens, F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, each document ended by id 2."""
    docs = table(spark, folder, "documents") if docs is None else docs
    tokens = with_token_bytes(docs.select("doc_id", "text"), "text", read_vocabulary(BYTE_VOCABULARY), keep_text=False)
    pieces = packing.cut_documents(tokens.withColumn("tokens", F.concat("tokens", token_suffix(2))), capacity=1024)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity=1024)


def rank_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the multilingual rank file, decode it again, and return checksums."""
    ranks = read_vocabulary(MULTILINGUAL_RANKS)
    encoded = bpe_backtrack.encode_by_ranks(table(spark, folder, "documents").select("doc_id", "text"), "text", ranks, keep_text=False)
    decoded = bpe_backtrack.decode_by_ranks(encoded, "tokens", ranks)
    return decoded.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how usual these links are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, "text", read_vocabulary(BYTE_VOCABULARY), read_model(PIECE_MODEL), keep_text=False)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
