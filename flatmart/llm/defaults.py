"""Default tokenizers, pseudonym key and holdout split for the named corpus queries and pipeline."""

import logging
import os
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from flatmart.llm.byte_bpe import ByteBpe
from flatmart.llm.quality_rules import RuleEnsemble, fit_rule_ensemble
from flatmart.llm.sentence_pieces import UnigramModel
from flatmart.sources.tables import load_table

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.flatmart.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs only"

_log = logging.getLogger(__name__)
_load_cached_unigram_model = cache(UnigramModel)


def load_byte_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return ByteBpe(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))


def load_unigram_model(tokenizer_dir: str | None = None) -> UnigramModel:
    """Load the SentencePiece model from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return _load_cached_unigram_model(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        _log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return (_INSECURE_DEFAULT_KEY if key is None else key).encode()


def held_out() -> Column:
    """Return a predicate for the third of `doc_id` values held out from quality model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = load_table(spark, data_dir, "labels").where(~held_out())
    return fit_rule_ensemble(load_table(spark, data_dir, "documents"), labels)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
