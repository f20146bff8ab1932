"""URL filtering using site rules, falling back to association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among blocked URLs. Each itemset is then counted over all
labelled URLs and becomes a rule if it meets the support and confidence thresholds. Rules are
matched through an inverted index, so classifying URLs takes a single pass without a shuffle.

The cost of FP-growth doubles with each token in a URL, so URLs with many tokens are mined level-wise
instead. A frequent itemset has at least half its count in one of the two groups, so no rule is lost.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kithgraph.llm.batches import text_of
from kithgraph.operators.frames import explode_computed
from kithgraph.sources.scratch import materialize_with_stats, scratch_scope

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as people write it, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TokenRule:
    """A rule that blocks URLs containing all of ``tokens``.

    Attributes:
        support: the fraction of blocked labelled URLs that contain the tokens.
        confidence: the fraction of labelled URLs containing the tokens that are blocked.
    """

    tokens: tuple[str, ...]
    support: float
    confidence: float


class InvertedIndex:
    """Finds the token sets contained in a URL, checking only those that share a token with it."""

    def __init__(self, token_sets: Sequence[tuple[str, ...]]):
        self._sizes = [len(tokens) for tokens in token_sets]
        self._postings = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            for token in tokens:
                self._postings[token].append(set_id)

    def matches(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the sets contained in ``tokens``, which must have no duplicates."""
        match_counts = Counter(
            set_id for token in tokens for set_id in self._postings.get(token, ())
        )
        return [
            set_id
            for set_id, count in match_counts.items()
            if count == self._sizes[set_id]
        ]


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end, lowercasing A-Z."""
    return translate(
        regexp_extract(url, HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def _extract_words(part: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(part), lit(WORD_PATTERN), 0))


def tokenize_url(url: Column) -> Column:
    """Return the distinct host, path and query words as prefixed tokens, such as ``host:casino``."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        return transform(
            _extract_words(part), lambda word: concat(lit(f"{prefix}:"), word)
        )

    query = regexp_extract(url, HOST_AND_PATH_PATTERN + "([^#]*)", 3)
    parts = {"host": extract_host(url), "path": extract_path(url), "query": query}
    return concat(*(tokenize_part(prefix, part) for prefix, part in parts.items()))


def _match_site_rule(url: Column, rules: Sequence[SiteRule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule, preferring block rules on ties."""
    dotted_host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def build_seed_labels(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    host_words: Sequence[str],
    url_col: str = "url",
) -> DataFrame:
    """Build ``(url, blocked)`` seed labels for an unlabelled crawl.

    A URL is labelled blocked if a site rule blocks it or its host contains one of ``host_words``.
    """
    url = text_of(url_col)
    is_blocklisted = _match_site_rule(url, site_rules)["verdict"].eqNullSafe(BLOCK)
    has_blocked_word = exists(
        _extract_words(extract_host(url)), lambda word: word.isin(*host_words)
    )
    return pages.select(
        col(url_col).alias("url"), (is_blocklisted | has_blocked_word).alias("blocked")
    )


def _aggregate_item_stats(
    examples: DataFrame, array_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the count and fraction of blocked examples for each ``item`` in ``array_col``."""
    blocked_count = count_if("blocked")
    by_item = explode_computed(examples, array_col, "item").groupBy("item")
    return by_item.agg(
        blocked_count.alias("blocked"),
        (blocked_count / F.count("*")).alias("confidence"),
        *extra_aggs,
    )


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> list[dict]:
    """Group frequent tokens that occur in exactly the same URLs (``twins``), with their ``confidence``.

    The result size is bounded by tokens per URL divided by the support, regardless of table size.
    """
    url_checksum = F.sum(col("url_hash").cast("decimal(38)")).alias("urls")
    frequent = _aggregate_item_stats(examples, "tokens", url_checksum).filter(
        col("blocked") >= min_count
    )
    equivalent_tokens = sort_array(collect_list("item")).alias("twins")
    return (
        frequent.groupBy("urls", "blocked", "confidence")
        .agg(equivalent_tokens)
        .toArrow()
        .to_pylist()
    )


def _mine_itemsets_by_level(
    baskets: DataFrame, min_count: int, max_length: int
) -> list[list[str]]:
    """Mine frequent itemsets of 2 to ``max_length`` sorted ``items`` by extending frequent prefixes."""
    itemsets = []
    candidates = baskets.groupBy(col("items").alias("rest")).count()
    candidates = candidates.withColumn("items", array().cast("array<string>"))
    for _ in range(max_length):
        candidates = candidates.selectExpr(
            "*", "posexplode(rest) AS (at, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, at + 2, size(rest)) AS rest",
            "count",
        )
        totals = candidates.groupBy("items").agg(F.sum("count").alias("total"))
        frequent = materialize_with_stats(
            totals.filter(col("total") >= min_count).select("items")
        )
        itemsets += (
            frequent.rows.filter("size(items) > 1").toArrow()["items"].to_pylist()
        )
        candidates = candidates.join(frequent.lookup, "items", "left_semi")
    return itemsets


def _mine_frequent_itemsets(
    examples: DataFrame,
    candidate_tokens: set[str],
    min_count: int,
    basket_tokens: int,
    max_length: int,
) -> set[tuple[str, ...]]:
    """Return a superset of the frequent itemsets of 2 to ``max_length`` ``candidate_tokens``."""

    @arrow_udf("array<string>")
    def build_basket(tokens: pa.Array) -> pa.Array:
        filtered_tokens = [
            sorted(candidate_tokens.intersection(row)) for row in tokens.to_pylist()
        ]
        return pa.array(filtered_tokens, pa.list_(pa.string()))

    if min(len(candidate_tokens), max_length) < 2:
        return set()
    is_wide = size("items") > basket_tokens
    blocked_baskets = examples.filter("blocked").select(
        build_basket("tokens").alias("items")
    )
    baskets = materialize_with_stats(
        blocked_baskets, wide=count_if(is_wide), narrow=count_if(~is_wide)
    )
    num_wide = baskets.totals["wide"]
    num_narrow = baskets.totals["narrow"]
    min_narrow_count = max(min_count - num_wide, math.ceil(min_count / 2))
    min_wide_count, itemsets = min_count - min_narrow_count + 1, []
    if num_narrow >= min_narrow_count:
        model = FPGrowth(minSupport=(min_narrow_count - 0.5) / num_narrow).fit(
            baskets.rows.filter(~is_wide)
        )
        narrow_itemsets = model.freqItemsets.filter(
            size("items").between(2, max_length)
        )
        itemsets += narrow_itemsets.toArrow()["items"].to_pylist()
    if num_wide >= min_wide_count:
        itemsets += _mine_itemsets_by_level(
            baskets.rows.filter(is_wide), min_wide_count, max_length
        )
    return {tuple(sorted(tokens)) for tokens in itemsets}


def _prune_redundant_rules(
    rules: list[TokenRule], equivalent_tokens: dict[str, list[str]]
) -> list[TokenRule]:
    """Drop rules implied by shorter ones, expand equivalent tokens and sort by descending confidence."""
    rule_itemsets = {rule.tokens for rule in rules}

    def is_redundant(tokens: tuple[str, ...]) -> bool:
        return any(
            not rule_itemsets.isdisjoint(combinations(tokens, n))
            for n in range(1, len(tokens))
        )

    minimal_rules = (
        replace(rule, tokens=tuple(sorted(variant)))
        for rule in rules
        if not is_redundant(rule.tokens)
        for variant in product(*map(equivalent_tokens.get, rule.tokens))
    )
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    rule_tokens: int = 3,
    basket_tokens: int = 10,
) -> list[TokenRule]:
    """Mine blocking rules from all ``(url, blocked)`` rows.

    Rows with a null in either column are ignored, and duplicate rows are counted separately.
    Returns no rules if there are no blocked rows.

    Args:
        min_support: the minimum fraction of blocked URLs that a rule must match.
        min_confidence: the minimum fraction of a rule's matches that must be blocked.
        min_urls: the minimum number of blocked URLs per rule, to avoid overfitting small tables.
        rule_tokens: the maximum number of tokens in a rule.
        basket_tokens: URLs with more candidate tokens than this are mined level-wise instead of by
            FP-growth. This does not affect the result.
    """
    valid_urls = labelled_urls.filter("url IS NOT NULL AND blocked IS NOT NULL")
    tokens = tokenize_url(text_of("url")).alias("tokens")
    with scratch_scope():
        url_hash = xxhash64("url").alias("url_hash")
        tokenized_urls = valid_urls.select(
            tokens, url_hash, col("blocked").cast("boolean")
        )
        examples = materialize_with_stats(tokenized_urls, blocked=count_if("blocked"))
        num_blocked = examples.totals["blocked"]
        min_count = max(min_urls, math.ceil(min_support * num_blocked), 1)
        token_groups = _find_frequent_tokens(examples.rows, min_count)
        equivalent_tokens = {row["twins"][0]: row["twins"] for row in token_groups}
        # Skip tokens that are rules on their own: any longer rule containing one is redundant.
        low_confidence_tokens = {
            row["twins"][0]
            for row in token_groups
            if row["confidence"] < min_confidence
        }
        itemsets = _mine_frequent_itemsets(
            examples.rows, low_confidence_tokens, min_count, basket_tokens, rule_tokens
        )
        candidates = [(token,) for token in equivalent_tokens] + sorted(itemsets)
        index = InvertedIndex(candidates)

        @arrow_udf("array<int>")
        def match_itemsets(tokens: pa.Array) -> pa.Array:
            return pa.array(
                map(index.matches, tokens.to_pylist()), pa.list_(pa.int32())
            )

        stats = _aggregate_item_stats(
            examples.rows.select("blocked", match_itemsets("tokens").alias("sets")),
            "sets",
        )
        meets_thresholds = (col("blocked") >= min_count) & (
            col("confidence") >= min_confidence
        )
        rule_stats = zip(*stats.filter(meets_thresholds).toArrow().to_pydict().values())
    rules = [
        TokenRule(candidates[set_id], count / num_blocked, confidence)
        for set_id, count, confidence in rule_stats
    ]
    return _prune_redundant_rules(rules, equivalent_tokens)


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    token_rules: Sequence[TokenRule],
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` to every row.

    ``rule`` is the longest matching site rule and takes precedence. Otherwise, the URL is blocked if
    it matches any of ``token_rules``; ``mined_rule`` is the first match. A URL that is null or has
    no ``://`` gets an empty host and path and is allowed. Duplicate rows get the same verdict.
    """
    index = InvertedIndex([rule.tokens for rule in token_rules])
    rule_names = [" ".join(rule.tokens) for rule in token_rules]

    @arrow_udf("string")
    def find_first_match(tokens: pa.Array) -> pa.Array:
        matches = map(index.matches, tokens.to_pylist())
        return pa.array(
            [rule_names[min(rule_ids)] if rule_ids else None for rule_ids in matches],
            pa.string(),
        )

    url = text_of(url_col)
    site_rule = _match_site_rule(url, site_rules)
    mined_rule = find_first_match(tokenize_url(url))
    mined_verdict = when(mined_rule.isNull(), ALLOW).otherwise(BLOCK)
    return pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": site_rule["name"],
            "mined_rule": mined_rule,
            "verdict": coalesce(site_rule["verdict"], mined_verdict),
        }
    )
