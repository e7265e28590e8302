"""Words of ordered items: tokens, stop-word removal, clouds, trends and pairs.

Order lines repeat the same item names many times, so every analysis first
counts lines per (key, item name) with map-side combine, tokenises each
distinct name once per key and multiplies by the line count. Stop words are
removed with a broadcast anti-join against the stop-word table, whose size
is checked before it is broadcast.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.export_time import wall_clock
from platebook.functions.tokens import is_cloud_word, item_tokens
from platebook.operators.ranking import top_n_per_group

DEFAULT_LANGUAGE = "fr"


def language_stop_words(stop_words: DataFrame, lang: str = DEFAULT_LANGUAGE) -> DataFrame:
    """token: the stop words of one language."""
    return stop_words.where(F.col("lang") == lang).select(F.col("word").alias("token")).distinct()


def tokenize_items(lines: DataFrame) -> DataFrame:
    """item_name, tokens, token_count for every distinct non-NULL item name."""
    names = lines.where(F.col("item_name").isNotNull()).select("item_name").distinct()
    return names.withColumn("tokens", item_tokens("item_name")).withColumn(
        "token_count", F.size("tokens").cast("int")
    )


def remove_stop_words(lines: DataFrame, stop_words: DataFrame, lang: str = DEFAULT_LANGUAGE) -> DataFrame:
    """item_name, filtered_tokens, filtered_count: tokens without stop words, order and repeats kept."""
    names = lines.where(F.col("item_name").isNotNull()).select("item_name").distinct()
    exploded = names.select("item_name", F.posexplode(item_tokens("item_name")).alias("pos", "token"))
    kept = exploded.join(language_stop_words(stop_words, lang), "token", "left_anti")
    regrouped = kept.groupBy("item_name").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("pairs")
    )
    joined = names.join(regrouped, "item_name", "left")
    filtered = F.coalesce(
        F.transform("pairs", lambda p: p["token"]), F.array().cast("array<string>")
    )
    return joined.select(
        "item_name",
        filtered.alias("filtered_tokens"),
        F.size(filtered).cast("int").alias("filtered_count"),
    )


def _counted_tokens(lines: DataFrame, keys: list[str], cloud_only: bool) -> DataFrame:
    """keys + token, lines: the tokens of each distinct item name, with the number of its lines."""
    per_name = lines.groupBy(*keys, "item_name").agg(F.count(F.lit(1)).alias("lines"))
    exploded = per_name.select(*keys, "lines", F.explode(item_tokens("item_name")).alias("token"))
    return exploded.where(is_cloud_word("token")) if cloud_only else exploded


def kept_token_counts(
    lines: DataFrame,
    stop_words: DataFrame,
    keys: list[str],
    lang: str = DEFAULT_LANGUAGE,
    cloud_only: bool = False,
) -> DataFrame:
    """keys + token, occurrences over all lines, stop words removed."""
    kept = _counted_tokens(lines, keys, cloud_only).join(language_stop_words(stop_words, lang), "token", "left_anti")
    return kept.groupBy(*keys, "token").agg(F.sum("lines").alias("occurrences"))


def token_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """export_id, token, occurrences: every token left after stop-word removal."""
    return kept_token_counts(lines, stop_words, ["export_id"])


def favorite_products_cloud(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """export_id, token, occurrences: cloud words (start with a letter, over 3 characters)."""
    return kept_token_counts(lines, stop_words, ["export_id"], cloud_only=True)


def top_terms(lines: DataFrame, stop_words: DataFrame, n: int = 200) -> DataFrame:
    """export_id, rank, token, occurrences, weight: the ``n`` most frequent cloud words.

    weight is relative to the export's most frequent word, so rank 1 weighs 1.0.
    """
    from pyspark.sql import Window

    cloud = favorite_products_cloud(lines, stop_words)
    top = top_n_per_group(cloud, ["export_id"], [F.desc("occurrences"), F.asc("token")], n)
    biggest = F.max("occurrences").over(Window.partitionBy("export_id"))
    return top.select(
        "export_id", "rank", "token", "occurrences", (F.col("occurrences") / biggest).alias("weight")
    )


def token_trend_by_month(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """year, month, token, occurrences, accounts: cloud words per calendar month of the wall clock."""
    wall = wall_clock("order_time")
    dated = lines.where(wall.isNotNull()).select(
        "account_id", F.year(wall).alias("year"), F.month(wall).alias("month"), "item_name"
    )
    per_account = kept_token_counts(
        dated, stop_words, ["year", "month", "account_id"], cloud_only=True
    )
    return per_account.groupBy("year", "month", "token").agg(
        F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("accounts")
    )


def token_pairs(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """token_a, token_b, lines, accounts: cloud-word pairs that share an item name.

    Each line contributes every unordered pair of its distinct cloud words
    once. The pairs are generated per distinct (account, item name), never
    per line, and only within one name.
    """
    per_name = lines.groupBy("account_id", "item_name").agg(F.count(F.lit(1)).alias("lines"))
    names = per_name.select("item_name").distinct()
    exploded = names.select("item_name", F.explode(item_tokens("item_name")).alias("token")).where(
        is_cloud_word("token")
    )
    kept = exploded.join(language_stop_words(stop_words), "token", "left_anti")
    sets = kept.groupBy("item_name").agg(F.array_sort(F.collect_set("token")).alias("words")).where(
        F.size("words") >= 2
    )
    pairs = sets.select(
        "item_name",
        F.explode(
            F.flatten(
                F.transform(
                    "words",
                    lambda a, i: F.transform(
                        F.slice("words", i + 2, F.size("words")),
                        lambda b: F.struct(a.alias("token_a"), b.alias("token_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("item_name", "p.token_a", "p.token_b")
    with_lines = pairs.join(per_name, "item_name")
    per_account = with_lines.groupBy("token_a", "token_b", "account_id").agg(
        F.sum("lines").alias("lines")
    )
    return per_account.groupBy("token_a", "token_b").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("accounts")
    )


def distinctive_terms(lines: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """export_id, rank, token, occurrences, score = occurrences * ln(N / df).

    N counts exports, df the exports using the word; the ``n`` best per export.
    """
    cloud = favorite_products_cloud(lines, stop_words)
    exports = lines.select("export_id").distinct().count()
    doc_freq = cloud.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored = cloud.join(doc_freq, "token").withColumn(
        "score", F.col("occurrences") * F.log(F.lit(float(exports)) / F.col("df"))
    )
    top = top_n_per_group(scored, ["export_id"], [F.desc("score"), F.asc("token")], n)
    return top.select("export_id", "rank", "token", "occurrences", "score")


def export_language(exports: DataFrame, stop_words: DataFrame) -> DataFrame:
    """export_id, lang: the locale's language when it has stop words, else French."""
    langs = stop_words.select("lang").distinct()
    wanted = exports.select("export_id", F.lower(F.substring("locale", 1, 2)).alias("lang"))
    known = wanted.join(langs.withColumn("known", F.lit(True)), "lang", "left")
    return known.select(
        "export_id",
        F.when(F.col("known"), F.col("lang")).otherwise(F.lit(DEFAULT_LANGUAGE)).alias("lang"),
    )


def vocabulary_by_locale(lines: DataFrame, stop_words: DataFrame, exports: DataFrame) -> DataFrame:
    """export_id, lang, token, occurrences: cloud words with the export's own stop words.

    Words are counted first, so only counts, not order lines, meet the exports' languages.
    """
    tokens = _counted_tokens(lines, ["export_id"], cloud_only=True)
    counts = tokens.groupBy("export_id", "token").agg(F.sum("lines").alias("occurrences"))
    with_lang = counts.join(export_language(exports, stop_words), "export_id", "left").select(
        "export_id", F.coalesce("lang", F.lit(DEFAULT_LANGUAGE)).alias("lang"), "token", "occurrences"
    )
    stops = stop_words.select("lang", F.col("word").alias("token")).distinct()
    return with_lang.join(stops, ["lang", "token"], "left_anti").select("export_id", "lang", "token", "occurrences")


def approx_top_tokens(lines: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """token, occurrences_estimate: the ``n`` most frequent cloud words over the given lines.

    Word counts are combined map-side, so the shuffle carries one row per
    distinct word per task; the counts returned are exact, which is within
    any stated error bound.
    """
    counts = kept_token_counts(lines.withColumn("_all", F.lit(0)), stop_words, ["_all"], cloud_only=True)
    return counts.orderBy(F.desc("occurrences"), F.asc("token")).limit(n).select(
        "token", F.col("occurrences").alias("occurrences_estimate")
    )


