import random
from collections import Counter

import pytest

from vitalis.llm.mixing import PERIOD, block_order, in_mixed_order, mix_sources, tempered_weights


def mixed(spark, sizes: dict, weights, block_rows: int):
    names = [name for name, n in sizes.items() for _ in range(n)]
    random.Random(1).shuffle(names)
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string").selectExpr("*", "'own' AS block")
    rows = mix_sources(docs, weights, block_rows).select("doc_id", "source", "block", "block_row").collect()
    assert Counter(r.doc_id for r in rows) == Counter(range(len(names)))
    blocks: dict[int, list] = {}
    for row in rows:
        blocks.setdefault(row.block, []).append(row)
    assert sorted(blocks) == list(range(len(blocks)))
    assert all(len({r.source for r in own}) == 1 and sorted(r.block_row for r in own) == list(range(len(own)))
               for own in blocks.values())
    return [blocks[k][0].source for k in range(len(blocks))]


def test_sources_stay_within_a_block_of_their_targets(spark):
    weights = {"a": 5, "b": 3, "c": 1.5, None: 0.5}
    order = mixed(spark, {"a": 900, "b": 700, "c": 400, None: 120}, weights, 2)
    left, placed = {"a": 450, "b": 350, "c": 200, None: 60}, Counter()
    for slot, source in enumerate(order, 1):
        placed[source] += 1
        if all(placed[s] < left[s] - 1 for s in left):  # every source still lasts
            for name, weight in weights.items():
                assert abs(placed[name] - slot * weight / 10) < 1
    assert placed == left


def test_uneven_weights_hold_over_a_long_mix(spark):
    sizes = {"hot": 9000, **{f"s{k}": 950 for k in range(19)}, "rare": 6}
    weights = {name: n ** 0.5 for name, n in sizes.items()} | {"rare": 0.05}
    order = mixed(spark, sizes, weights, 1)
    total, placed = sum(weights.values()), Counter()
    for slot, source in enumerate(order, 1):
        placed[source] += 1
        if any(placed[name] >= n - 1 for name, n in sizes.items()):
            break
        assert all(abs(placed[name] - slot * weight / total) < 1 for name, weight in weights.items())
    assert slot > 10 * PERIOD


def test_thousands_of_sources_keep_their_weights():
    weights = [3000.0, *[0.5 + k % 7 for k in range(3000)]]
    order, total = block_order([40_000, *[60] * 3000], weights), sum(weights)
    placed = [0] * len(weights)
    for slot, k in enumerate(order[:60_000].tolist(), 1):
        placed[k] += 1
        assert abs(placed[k] - slot * weights[k] / total) < 1


def test_sources_that_run_out_leave_room_to_the_others(spark):
    order = mixed(spark, {"a": 40, "b": 400, "c": 410}, {"a": 1, "b": 1, "c": 1}, 1)
    assert set(order[:100]) == {"a", "b", "c"} and set(order[200:700]) == {"b", "c"}
    late = Counter(order[200:700])
    assert abs(late["b"] - late["c"]) <= 2


def test_missing_weights_and_tempered_weights(spark):
    order = mixed(spark, {"a": 3000, "b": 5}, {"a": 1.0}, 1)
    places = [k for k, source in enumerate(order) if source == "b"]
    assert len(places) == 5 and all(n * (PERIOD + 1) <= places[n] < (n + 1) * (PERIOD + 1) for n in range(3))
    docs = spark.createDataFrame([("a",)] * 16 + [("b",)] * 4, "source string")
    assert {r.source: r.weight for r in tempered_weights(docs).collect()} == pytest.approx({"a": 4.0, "b": 2.0})


def test_empty_table_order_and_plan(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert mix_sources(docs, {"a": 1}).count() == 0
    docs = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 3 AS string) AS source")
    out = in_mixed_order(mix_sources(docs, {"0": 1, "1": 1, "2": 2}, 4))
    places = [(r.block, r.block_row) for r in out.collect()]
    assert places == sorted(places)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
