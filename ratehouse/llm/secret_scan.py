"""Detect credentials by matching known formats and scoring tokens for randomness.

Two character-level Markov models are trained from labelled tokens, one on random strings and one on
ordinary identifiers. A token is flagged as a secret if it is much more likely under the first.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    elt,
    explode,
    get,
    initcap,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    size,
    split,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from ratehouse.llm.spans import (
    ARROW_SPAN_FIELDS,
    SPAN_FIELDS,
    Coverage,
    Rule,
    Span,
    redact_text,
    find_spans,
)
from ratehouse.llm.texts import flatten_bytes, text_slices, sanitize_text

KNOWN_FORMATS = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i)(password|passwd|secret|token|key)["']? *[:=]""",
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
)
LONG_TOKEN = Rule("random", r"[A-Za-z0-9+/_-]{16,}={0,2}", r"[A-Za-z0-9+/_-]{16}")

# Common key encodings: hex, base32, base36, base62 and base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Common words in source code identifiers and paths.
CODE_WORDS = tuple(
    """abstract access account action adapter address application array async attribute
    authentication background batch block buffer builder by cache callback channel check class
    client column command component config configuration connection content context controller
    count create current data database default delete description development directory display
    document download element enabled engine environment error event exception execute factory
    field file filter find first format from function get global group handler header helper http
    id image implementation index information initialize input instance interface internal item
    java json key layout length level library list listener load local lock manager map max memory
    message method model module name network next node notification number object of on option
    output package page parameter parse path point policy position process project property
    provider public query queue read record remove request resource response result row run
    schema search security server service session set settings size source start state static
    status storage stream string support system table task template test text thread time to type
    update user utils validation value version view window with worker write""".split()
)

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-=")
_ALPHABET = "^" + "".join(_CLASSES)
_CLASS_OF = np.repeat(np.arange(len(_CLASSES) + 1), [1, *map(len, _CLASSES)])
_SYMBOL_OF = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])
# Weights of the trigram, bigram and character-class bigram models, in that order.
_INTERPOLATION_WEIGHTS = (0.4, 0.3, 0.3)


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector based on known formats and character trigram likelihood ratios.

    ``log_ratios[a, b, c]`` is the log2 likelihood ratio (random vs. ordinary) of ``c`` following
    ``a`` and ``b``. A token is flagged as a secret if its score meets both the ``min_bits`` and
    ``min_bits_per_character`` thresholds.
    """

    log_ratios: np.ndarray
    min_bits: float = 12.0
    min_bits_per_character: float = 0.5

    @classmethod
    def train(cls, samples_df: DataFrame, **thresholds: float) -> SecretScanner:
        """Train a scanner from the character trigram counts of ``samples_df`` (token, is_secret).

        Rows with a null token or label, or with characters that cannot occur in a key, are ignored.
        """
        trigrams = regexp_extract_all(concat(lit("^^"), "token"), lit("(?=(...))"))
        trigram_counts = (
            samples_df.filter(col("token").rlike(r"\A[A-Za-z0-9+/_=-]+\z"))
            .filter(col("is_secret").isNotNull())
            .select(col("is_secret").cast("boolean"), explode(trigrams).alias("triple"))
            .groupBy("is_secret", "triple")
            .count()
            .toArrow()
        )
        counts = np.zeros((2, *[len(_ALPHABET)] * 3))
        symbols = _SYMBOL_OF[
            flatten_bytes(trigram_counts["triple"].combine_chunks())[0]
        ].reshape(-1, 3)
        counts[(trigram_counts["is_secret"].to_numpy().astype(int), *symbols.T)] = (
            trigram_counts["count"]
        )
        ordinary_probs, random_probs = map(_fit_markov_model, counts)
        return cls(
            np.log2(random_probs / ordinary_probs).astype(np.float32), **thresholds
        )

    def evidence(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio in bits; positive means more likely random."""
        data, offsets = flatten_bytes(
            pa.array(["^^" + token for token in tokens], pa.string())
        )
        symbols = _SYMBOL_OF[data]
        bits = self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]] * (
            symbols[2:] > 0
        )
        token_indices = np.repeat(np.arange(len(tokens)), np.diff(offsets))
        return np.bincount(token_indices[2:], bits, len(tokens))

    def spans(self, text: Column | str = "text") -> Column:
        """Return known-format and ``random`` secret spans in the full text, sorted by start."""

        @arrow_udf(f"array<struct<{SPAN_FIELDS}>>")
        def secrets(texts: pa.Array) -> pa.Array:
            spans_by_row = [spans for _, spans in self._scan(texts)]
            return pa.array(spans_by_row, pa.list_(pa.struct(ARROW_SPAN_FIELDS)))

        return secrets(sanitize_text(text))

    def redaction(
        self, text: Column | str = "text", placeholder: str = "[SECRET]"
    ) -> Column:
        """Return the text with secrets replaced by ``placeholder``, or null if it has none."""

        @arrow_udf("string")
        def redact(texts: pa.Array) -> pa.Array:
            redacted = [
                redact_text(doc, spans, placeholder) if spans else None
                for doc, spans in self._scan(texts)
            ]
            return pa.array(redacted, pa.string())

        return redact(sanitize_text(text))

    def _scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        """Yield (text, secret spans) per row; the text is only populated for candidate rows."""
        for chunk in text_slices(texts):
            candidates = {
                row_idx: (text, spans)
                for row_idx, text, spans in find_spans(chunk, _ALL_RULES)
            }
            tokens = list(
                {
                    text[span.start : span.end]
                    for text, spans in candidates.values()
                    for span in spans
                    if span.kind == LONG_TOKEN.kind
                }
            )
            random_tokens = {
                token
                for token, bits in zip(
                    tokens, self.evidence([t.rstrip("=") for t in tokens])
                )
                if bits >= max(self.min_bits, self.min_bits_per_character * len(token))
            }
            for row_idx in range(len(chunk)):
                text, spans = candidates.get(row_idx, ("", []))
                yield text, _filter_secret_spans(text, spans, random_tokens)


_ALL_RULES = (*KNOWN_FORMATS, LONG_TOKEN)


def find_secrets(documents_df: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``spans`` column (kind, start, end) listing the secrets in each row's full ``text``.

    Null and empty texts have no spans. Spans may overlap; ties on start offset follow the order of
    ``KNOWN_FORMATS``. Every row is scanned, including duplicates and rows with nulls in other
    columns. Empty input yields an empty result. Other columns are preserved, but an existing
    ``spans`` column is overwritten.
    """
    return documents_df.withColumn("spans", scanner.spans())


def redact_secrets(documents_df: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Redact the secrets that ``find_secrets`` detects, and update ``n_chars`` if present.

    Rows without secrets, including those with null text, are unchanged.
    """
    redacted_text = scanner.redaction()
    column_updates = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in documents_df.columns:
        column_updates["n_chars"] = coalesce(length(redacted_text), "n_chars")
    return documents_df.withColumns(column_updates)


def build_labelled_tokens(
    documents_df: DataFrame,
    max_documents: int = 1_000,
    num_synthetic: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Build training samples (token, is_secret) for an unlabelled corpus.

    Positive examples are ``num_synthetic`` random keys. Negative examples are the same number of
    identifiers built from ``CODE_WORDS``, plus words from at most ``max_documents`` documents in
    the same naming styles, so that long words in the corpus's languages are not flagged as random.
    """
    spark = documents_df.sparkSession
    sample_key = xxhash64("doc_id", lit(seed))
    sample_keys_df = (
        documents_df.select(sample_key.alias("chance"))
        .orderBy("chance")
        .limit(max_documents)
    )
    texts_df = (
        documents_df.select(sample_key.alias("chance"), sanitize_text().alias("text"))
        .join(broadcast(sample_keys_df), "chance", "left_semi")
        .orderBy("chance", xxhash64("text"))
        .limit(max_documents)
        .repartition("chance")
    )
    # Skip words that are very long, next to digits or in mixed case: they could be key fragments.
    word_regex = r"(?:[A-Z]?[a-z]{1,64}+|[A-Z]{1,64}+)(?![A-Za-z0-9+/_=-])"
    phrase_regex = rf"(?<![A-Za-z0-9+/_=-]){word_regex}(?: {word_regex}){{0,2}}"
    corpus_phrases_df = texts_df.select(
        explode(regexp_extract_all("text", lit(phrase_regex), 0))
    ).select(lower("col").alias("phrase"))
    code_phrases_df = _sample_choices(
        spark, num_synthetic, lit(list(CODE_WORDS)), 3, seed
    ).select(array_join("draws", " ").alias("phrase"))
    negatives_df = corpus_phrases_df.unionByName(code_phrases_df).select(
        _as_identifier(col("phrase")).alias("token"), lit(False).alias("is_secret")
    )

    alphabet = get(
        lit(list(KEY_ALPHABETS)), (col("id") % len(KEY_ALPHABETS)).cast("int")
    )
    positives_df = _sample_choices(
        spark, num_synthetic, split(alphabet, ""), 40, seed
    ).select(array_join("draws", "").alias("token"), lit(True).alias("is_secret"))
    return negatives_df.unionByName(positives_df)


def _sample_choices(
    spark: SparkSession, num_rows: int, choices: Column, num_draws: int, seed: int
) -> DataFrame:
    def sample_choice(position: Column) -> Column:
        choice_idx = pmod(xxhash64("id", position, lit(seed)), size("choices"))
        return get("choices", choice_idx.cast("int"))

    positions = sequence(lit(1), lit(num_draws))
    return (
        spark.range(num_rows)
        .withColumn("choices", choices)
        .select(transform(positions, sample_choice).alias("draws"))
    )


def _as_identifier(phrase: Column) -> Column:
    """Format a lowercase phrase as an identifier.

    Hashes of the phrase select the naming style and any numeric suffix or date or separator prefix.
    """

    def join_words(words: Column, sep: str) -> Column:
        return replace(words, lit(" "), lit(sep))

    pascal_case = join_words(initcap(phrase), "")
    styles = (
        *(join_words(phrase, sep) for sep in ("", "_", "-", "/")),
        *(join_words(upper(phrase), sep) for sep in ("", "_")),
        pascal_case,
        overlay(pascal_case, substring(phrase, 1, 1), 1),
    )
    style_idx = pmod(F.hash(phrase), lit(len(styles))) + 1
    bucket = pmod(xxhash64(phrase), lit(21_000))
    date = date_from_unix_date((bucket * 7).cast("int"))
    separators = repeat(elt((bucket % 4 + 1).cast("int"), *map(lit, "-_/+")), 8)
    prefix = when(bucket.between(2_100, 2_900), concat(date, lit("-"))).when(
        bucket < 50, separators
    )
    return concat_ws("", prefix, elt(style_idx, *styles), when(bucket < 2_100, bucket))


def _fit_markov_model(triples: np.ndarray) -> np.ndarray:
    """Estimate ``P(c | a, b)`` by interpolating trigram, bigram and character-class models.

    Each model is smoothed towards the next lower order.
    """

    def smooth(
        counts: np.ndarray, prior: np.ndarray | float, weight: float
    ) -> np.ndarray:
        return (counts + weight * prior) / (counts.sum(axis=-1, keepdims=True) + weight)

    bigram_counts = triples.sum(axis=0)
    one_hot = np.eye(_CLASS_OF.max() + 1)[_CLASS_OF]
    transitions = smooth(
        one_hot.T @ bigram_counts @ one_hot, 1 / one_hot.shape[1], 1.0
    ) / one_hot.sum(axis=0)
    p_class = one_hot @ transitions @ one_hot.T
    p_bigram = smooth(bigram_counts, p_class, len(_ALPHABET))
    p_trigram = smooth(triples, p_bigram, len(_ALPHABET))
    return sum(
        weight * model
        for weight, model in zip(_INTERPOLATION_WEIGHTS, (p_trigram, p_bigram, p_class))
    )


def _filter_secret_spans(
    text: str, spans: list[Span], random_tokens: set[str]
) -> list[Span]:
    known_coverage = Coverage([span for span in spans if span.kind != LONG_TOKEN.kind])
    return [
        span
        for span in spans
        if span.kind != LONG_TOKEN.kind
        or (
            text[span.start : span.end] in random_tokens
            and not known_coverage.contains(span)
        )
    ]
