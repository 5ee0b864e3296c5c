"""Predefined corpus jobs that run on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    compression_classifier,
    jaccard_join,
    line_dedup,
    mixing,
    piece_dropout,
    quality_rules,
    secret_scan,
    text_measures,
    threshold_search,
    token_files,
)
from orderloom.llm.columns import let, null_to_empty, with_struct_fields, split_words
from orderloom.llm.tables import read_table
from orderloom.llm.tokenizing import tokenize, vocabulary_path
from orderloom.session import new_temp_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
GOOD_SCORE = 0.3
# Temperature sampling upweights small sources, languages and topics without making the distribution uniform.
MIX_TARGETS = {
    "source": mixing.TemperatureShares(0.7),
    "lang": mixing.TemperatureShares(0.7),
    "topic": mixing.TemperatureShares(0.9),
}


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and a hash of the remaining text."""
    deduplicated_df = line_dedup.drop_repeated_lines(_read_texts(spark, path))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, path: str) -> DataFrame:
    """Return counts and a hash of each document's pattern-matched secrets, plus all its spans as a string."""
    documents = _read_texts(spark, path)
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_training_samples(documents)
    )
    pattern_kinds = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(documents, model).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules.

    The two base rules are evaluated directly from the counts, so the cascade only includes the style rules.
    """
    evaluated_df = quality_rules.evaluate_quality(
        _read_texts(spark, path), quality_rules.STYLE_RULES
    )
    n_words = F.col("n_words")
    base_failed = quality_rules.too_few_words(n_words) | quality_rules.too_repetitive(
        F.col("n_repeat_words"), n_words
    )
    return with_struct_fields(
        evaluated_df, text_measures.text_metrics(null_to_empty("text"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
    )


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of ids to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _read_texts(spark, path)
    model = compression_classifier.fit_classifier(
        documents, read_table(spark, path, "labels").filter(~held_out)
    )
    return compression_classifier.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity of at least 75%)."""
    return jaccard_join.find_near_duplicate_groups(_read_texts(spark, path))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_temp_path(spark)
    tokenized_df = tokenize(
        _read_texts(spark, path),
        vocabulary_path(WORD_VOCABULARY),
        END_OF_DOCUMENT,
        word_by_word=True,
    )
    token_files.write_token_files(tokenized_df, output_dir)
    stored_df = token_files.read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Return the top five matches among all embeddings for each embedding whose id is divisible by 50."""
    vectors_df = threshold_search.quantize_embeddings(
        read_table(spark, path, "embeddings")
    )
    return threshold_search.top_k(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def dropout_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE dropout, and whether they decode to the original text."""
    return piece_dropout.encode_documents(
        _read_texts(spark, path), vocabulary_path(PIECE_MODEL)
    )


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's sampling probability for the balanced corpus, and whether it was selected."""
    mixed_df = sample_balanced_corpus(read_table(spark, path, "documents"))
    return mixed_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def sample_balanced_corpus(documents: DataFrame) -> DataFrame:
    """Mix documents to match ``MIX_TARGETS``, counting words as tokens and deriving topics from their vocabulary."""

    def extract_features(words: Column) -> Column:
        return F.struct(
            mixing.vocabulary_topic(words).alias("topic"),
            F.size(words).cast("long").alias("n_tokens"),
        )

    return mixing.mix_documents(
        with_struct_fields(
            documents, let(split_words(null_to_empty("text")), extract_features)
        ),
        MIX_TARGETS,
    )


def _read_texts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "documents").select("doc_id", "text")
