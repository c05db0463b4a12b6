"""The bitmap of repeated items, on hashes made up for the test."""

import numpy as np
import pyarrow as pa

from padron.llm.sketch import is_common, may_repeat, repeat_sketch


def test_many_different_items_do_not_fill_the_bitmap(spark):
    def hashes(batch: pa.RecordBatch):
        yield batch.column("h").to_numpy().view(np.uint64)

    # Four times as many different items as bits; a hundred occur twice, ten of them often.
    items = spark.range(1 << 18).selectExpr("xxhash64(id) AS h", "id")
    rows = items.selectExpr("explode(array_repeat(h, IF(id < 10, 20, IF(id < 100, 2, 1)))) AS h").repartition(5)
    sketch = repeat_sketch(rows, hashes, log_bits=16).value
    h = np.array([r.h for r in items.orderBy("id").collect()], dtype=np.int64).view(np.uint64)
    assert may_repeat(sketch, h[:100]).all() and is_common(sketch, h[:10]).all()
    assert may_repeat(sketch, h[100:]).mean() < 0.001
    assert is_common(sketch, h[10:]).mean() < 0.01


def test_no_items(spark):
    sketch = repeat_sketch(spark.createDataFrame([], "h long"), lambda batch: iter(()), log_bits=16).value
    assert not may_repeat(sketch, np.arange(9, dtype=np.uint64)).any()
