"""Extract the main text of a web page as its highest-scoring token span.

Words have positive scores and tags negative ones, so the best span has much prose and little markup.
See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009).
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import map_rows, use_small_batches
from daytally.llm.expressions import null_to_empty
from daytally.llm.html_tokens import FURNITURE, LINK_WORD, WORD, tokens

# Elements used to structure prose rather than for page layout.
_PROSE_TAGS = (
    "abbr b blockquote br cite code dd del dl dt em figcaption figure font h1 h2 h3 h4 h5 h6 i img "
    "ins kbd li mark ol p pre q s small span strong sub sup td th time tr u ul wbr"
).split()
# Prior probability that a feature occurs inside the article, and the weight of that prior as a
# pseudo-count.
_PRIORS = {
    **{f"<{name}>": 0.95 for name in _PROSE_TAGS},
    "<a>": 0.5,
    FURNITURE: 0.1,
    LINK_WORD: 0.05,
    WORD: 0.8,
}
_OTHER_TAG_PRIOR = 0.05
_PRIOR_OBSERVATIONS = 10
# The model keeps the sample's most frequent features; all others fall back to their priors.
_MAX_FEATURES = 10_000


@dataclass(frozen=True)
class FeatureWeights:
    """In-article and total occurrence counts for each feature, learned from labelled pages."""

    observed: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def of(self, feature: str) -> float:
        """Return a feature's score: its in-article probability for words, or the log of it for tags."""
        article_count, total_count = self.observed.get(feature, (0, 0))
        feature_type = WORD if feature.startswith(WORD) else feature
        prior = _PRIORS.get(feature_type, _OTHER_TAG_PRIOR)
        probability = (article_count + prior * _PRIOR_OBSERVATIONS) / (
            total_count + _PRIOR_OBSERVATIONS
        )
        return (
            probability if feature_type in (WORD, LINK_WORD) else math.log(probability)
        )


def fit(pages: DataFrame, sample_size: int = 5_000) -> FeatureWeights:
    """Fit feature weights on up to ``sample_size`` labelled pages, sampled by ``page_id`` hash.

    A page is labelled if its author or an annotator wrapped its content in an ``article`` or
    ``main`` element. The fitted weights also apply to unlabelled pages. If no page is labelled,
    the built-in priors are used.
    """

    def count_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        article_counts = Counter()
        total_counts = Counter()
        for (page,) in rows:
            for token in tokens(page):
                article_counts[token.feature] += token.count * token.is_marked
                total_counts[token.feature] += token.count
        return (
            (feature, article_counts[feature], count)
            for feature, count in total_counts.items()
        )

    labelled = pages.filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select(
        F.xxhash64("page_id").alias("draw"), "html"
    )
    sample_keys = labelled.select("draw").orderBy("draw").limit(sample_size)
    sample = labelled.join(F.broadcast(sample_keys), "draw", "left_semi").select("html")
    counts = (
        map_rows(sample, count_features, "feature string, inside long, total long")
        .groupBy("feature")
        .agg(F.sum("inside"), F.sum("total").alias("total"))
        .orderBy(F.desc("total"), "feature")
        .take(_MAX_FEATURES)
    )
    return FeatureWeights(
        {feature: (in_article, total) for feature, in_article, total in counts}
    )


def with_main_text(
    pages: DataFrame, weights: FeatureWeights = FeatureWeights()
) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Ties go to the first span, and
    the cost is linear in page length. An existing ``text`` column is overwritten; other columns pass
    through unread. Duplicate rows are kept, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (extract_main_text(page.as_py(), weights) for page in batch),
                pa.string(),
            )

    use_small_batches(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(null_to_empty("html")))


def extract_main_text(page: str, weights: FeatureWeights) -> str:
    """Return the blocks that overlap the best span, one per line, with whitespace collapsed."""
    page_tokens = list(tokens(page))
    scores = {
        feature: weights.of(feature)
        for feature in {token.feature for token in page_tokens}
    }
    best_span = page_tokens[
        find_max_subarray(scores[token.feature] * token.count for token in page_tokens)
    ]
    if not best_span:
        return ""
    main_tokens = (
        token
        for token in page_tokens
        if best_span[0].block <= token.block <= best_span[-1].block
    )
    blocks = groupby(main_tokens, key=lambda token: token.block)
    lines = (
        " ".join("".join(token.text for token in block).split()) for _, block in blocks
    )
    return "\n".join(line for line in lines if line)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Find the maximum-sum slice with Kadane's algorithm. Ties go to the slice that ends first."""
    best_slice, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice
