"""Allow or block URLs using curated rules, falling back to a classifier when none matches.

The classifier is a logistic regression on hashed character n-grams of host and path. Parsing,
rules and scoring are Spark expressions in a single projection, with no shuffle or Python UDF.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.expressions import lower_ascii, evaluate_once

NGRAM_SIZES = (3, 4, 5)
MAX_HASH_BUCKETS = 1 << 18
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule can allow or block, not {self.verdict}.")

    def fits(self) -> Column:
        """Return a predicate for whether the rule matches a row's ``host`` and ``path``."""
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host.lower()}")
        return host_matches & F.col("path").startswith(self.path)

    def precedence(self) -> tuple:
        """Return the rule's sort key. The matching rule with the highest key takes precedence."""
        return len(self.host + self.path), len(self.host), self.verdict == "block"


@dataclass(frozen=True)
class UrlModel:
    """A weight per hash bucket and an intercept. A positive margin favours blocking."""

    weights: tuple[float, ...]
    intercept: float


def extract_url_parts(url_column: str = "url") -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` after it.

    The query and fragment are excluded. Both parts are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_column, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def _hash_ngrams() -> Column:
    """Return distinct host and path n-gram hashes, namespaced by part and with boundary markers."""

    def hash_part(part: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(part), ngram))

    hash_arrays = (
        hash_part(part, length) for part in ("host", "path") for length in NGRAM_SIZES
    )
    return F.array_distinct(F.concat(*hash_arrays))


def _margin(model: UrlModel) -> Column:
    """Compute a URL's margin (log-odds). ``hash`` gives the bucket HashingTF uses in training."""

    def sum_weights(weights: Column) -> Column:
        buckets = F.transform(
            _hash_ngrams(), lambda ngram: F.pmod(F.hash(ngram), len(model.weights))
        )
        return F.aggregate(
            buckets, F.lit(model.intercept), lambda acc, bucket: acc + weights[bucket]
        )

    # A single string is constant-folded into an array; a literal per weight would bloat the plan.
    weights_csv = F.lit(",".join(map(repr, model.weights)))
    return evaluate_once(F.split(weights_csv, ",").cast("array<double>"), sum_weights)


def train_url_model(
    labelled: DataFrame, n_buckets: int = 1 << 14, penalty: float = 0.001
) -> UrlModel:
    """Fit the classifier on all rows of a DataFrame with ``url`` and boolean ``blocked``.

    Rows with a null are ignored. If there is only one class, the model always predicts it. With
    no training examples, it allows every URL.
    """
    if not 0 < n_buckets <= MAX_HASH_BUCKETS:
        raise ValueError(
            f"The weights travel with the plan, so there are at most {MAX_HASH_BUCKETS}."
        )
    label = F.col("blocked").cast("double").alias("label")
    examples = labelled.select("url", label).dropna().withColumns(extract_url_parts())
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel((0.0,), float("inf" if max_label else "-inf"))
    hashing_tf = HashingTF(
        numFeatures=n_buckets, inputCol="grams", outputCol="features"
    )
    features = hashing_tf.transform(
        examples.select("label", _hash_ngrams().alias("grams"))
    )
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=30).fit(
        features
    )
    return UrlModel(tuple(model.coefficients.toArray().tolist()), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule applies; ties go to the longer host, then to the blocking rule. If
    none matches, ``rule`` is null and the URL is blocked when its probability is at least
    ``block_threshold``. A null or malformed URL is treated as an empty host and path. Rows are
    classified independently, and existing columns with these five names are replaced.
    """
    rule_matches = (
        F.when(rule.fits(), F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)))
        for rule in sorted(rules, key=UrlRule.precedence, reverse=True)
    )
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))

    scored = pages.withColumns(extract_url_parts()).withColumns(
        {"rule": best_match, "block_probability": 1 / (1 + F.exp(-_margin(model)))}
    )
    predicted = F.when(
        F.col("block_probability") >= block_threshold, "block"
    ).otherwise("allow")
    return scored.withColumns(
        {"verdict": F.coalesce(F.col("rule")[1], predicted), "rule": F.col("rule")[0]}
    )
