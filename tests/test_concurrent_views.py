from concurrent.futures import ThreadPoolExecutor

from trowel.sources.store import materialize


def test_concurrent_sessions_can_publish_same_view_name(spark):
    def publish_rows(row_count: int) -> int:
        return materialize(
            spark.newSession().range(row_count), "published_at_once", None
        ).count()

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(publish_rows, range(1, 7))) == list(range(1, 7))
    assert spark.table("published_at_once").count() in range(1, 7)
    assert publish_rows(9) == spark.newSession().table("published_at_once").count() == 9
