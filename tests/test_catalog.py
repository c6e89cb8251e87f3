from collections import Counter

from tenorline.operators.catalog import resolve_catalog, shuffle_catalog
from tests.brute_force import group_rows
from tests.support import make_df, read_table, collect_dicts, collect_tuples


def test_shuffle_is_deterministic_permutation(spark, odd_dir):
    entries = read_table(odd_dir, "catalog_entries")
    catalog_df = make_df(spark, "catalog_entries", entries)
    shuffled_df = shuffle_catalog(catalog_df)
    resolved_columns = ["feed_id", "metric_id", "href"]
    assert collect_tuples(shuffled_df, *resolved_columns) == collect_tuples(
        resolve_catalog(catalog_df), *resolved_columns
    )
    for feed_rows in group_rows(collect_dicts(shuffled_df), "feed_id").values():
        assert sorted(row["visit_pos"] for row in feed_rows) == list(
            range(len(feed_rows))
        )
    reordered_df = make_df(spark, "catalog_entries", entries[::-1]).repartition(5)
    assert collect_tuples(shuffle_catalog(reordered_df)) == collect_tuples(shuffled_df)
    assert collect_tuples(shuffle_catalog(catalog_df, seed=43)) != collect_tuples(
        shuffled_df
    )


def test_shuffle_is_approximately_uniform(spark):
    entries = [(feed, n, name) for feed in range(6000) for n, name in enumerate("abc")]
    shuffled_rows = sorted(
        collect_tuples(shuffle_catalog(make_df(spark, "catalog_entries", entries)))
    )
    permutation_counts = Counter(
        tuple(row[-1] for row in shuffled_rows[n : n + 3])
        for n in range(0, len(entries), 3)
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )
