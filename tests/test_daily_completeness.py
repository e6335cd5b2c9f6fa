import re
from datetime import date, datetime

from kitwright.operators import changes
from tests.support import (
    to_multiset,
    make_content,
    get_final_plan,
    make_df,
    make_kit,
    make_warehouse,
)


def test_daily_aggregation_partition_count_scales_with_stock_size(spark, monkeypatch):
    monkeypatch.setattr(changes, "STOCK_ROWS_PER_TASK", 2)
    num_kits = spark.sparkContext.defaultParallelism + 20
    stock = [
        row
        for id in range(num_kits)
        for row in (make_kit(id, product_id=1), make_content(num_kits + id, id, 2))
    ]
    warehouse = make_warehouse(spark, stock=stock, product_component=[(1, 2, 1)])
    deletes = make_df(
        spark, "stock_change", [(1, datetime(2024, 2, 1, 9), "D", num_kits)]
    )
    day1, day2 = date(2024, 2, 1), date(2024, 2, 2)

    trend = changes.compute_daily_completeness(warehouse, deletes, day1, 2)

    assert to_multiset(trend) == to_multiset(
        [
            (day1, "COMPLETE", num_kits, 0),
            (day2, "COMPLETE", num_kits - 1, 0),
            (day2, "EMPTY", 1, 1),
        ]
    )
    partition_counts = re.findall(
        r"hashpartitioning\(kit_stock_id#\w+, component_product_id#\w+, (\d+)\)",
        get_final_plan(trend),
    )
    assert partition_counts == [str(num_kits + 1)] * 2
