"""The random walk against a dense solution, and streamed counts against a batch count."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from lorehouse.operators.graph import influence
from lorehouse.plans import lineage
from lorehouse.sources.landing import RECORD_SCHEMA
from lorehouse.streaming import residents


def _walk(links: set[tuple[int, int]], people: int, damping: float) -> np.ndarray:
    """Share of visits by solving the walk's equations for all people at once."""
    member = np.zeros((people, 1 + max(g for g, _ in links)))
    for group, person in links:
        member[person, group] = 1
    degree, size = member.sum(1), np.maximum(1, member.sum(0))
    move = np.where(degree[:, None] > 0, damping * (member / np.maximum(1, degree)[:, None]) @ (member / size).T + (1 - damping) / people, 1 / people)
    equations = np.vstack([move.T - np.eye(people), np.ones(people)])
    return np.linalg.lstsq(equations, np.append(np.zeros(people), 1), rcond=None)[0]


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_influence_equals_the_walk(spark, damping):
    rng = random.Random(3)
    links = {(g, min(59, int(rng.expovariate(0.06)))) for g in range(25) for _ in range(rng.choice([1, 2, 30]))}
    links |= {(30 + i, 60 + i + j) for i in range(12) for j in (0, 1)}
    films = [(g, json.dumps([str(p) for h, p in sorted(links) if h == g] * 2 + ["999", "x"])) for g in {g for g, _ in links}]
    films += [(90, None), (91, '["1"]]'), (92, "[]")]
    people = spark.createDataFrame([(i, f"p{i}") for i in range(80)], "id long, name string")
    found = lineage.character_influence(people, spark.createDataFrame(films, "id long, characters string"), damping).collect()
    assert len(found) == 80 and abs(sum(r["influence"] for r in found) - 1) < 1e-9
    expected = _walk(links, 80, damping)
    for row in found:
        assert row["films"] == sum(p == row["people_id"] for _, p in links)
        assert row["influence"] == pytest.approx(expected[row["people_id"]], rel=1e-3)


def test_influence_without_links(spark):
    assert influence(spark.createDataFrame([], "group long, member long")).count() == 0
    people = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    found = lineage.character_influence(people, spark.createDataFrame([], "id long, characters string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [(1, "a", 0, 0.5), (2, None, 0, 0.5)]


def _row(key, batch, page, position, home, endpoint="people", body=None):
    """A made-up landed record."""
    body = body or json.dumps({"name": "n"} if home is None else {"homeworld": home})
    stamp = f"2025-01-{batch:02d} 00:00:00"
    return ("swapi", endpoint, key, batch, stamp, page, position, stamp, None, body)


def _land(spark, rows, folder, files=1):
    text = RECORD_SCHEMA.replace("timestamp", "string")
    frame = spark.createDataFrame(rows, text)
    frame = frame.withColumns({name: frame[name].cast("timestamp") for name in ("batch_at", "fetched_at")})
    frame.repartition(files).write.mode("append").parquet(folder)


def _expected(rows):
    newest = {}
    for source, endpoint, key, batch, _, page, position, _, _, body in rows:
        try:
            fields = json.loads(body)
        except ValueError:
            continue
        if endpoint == "people" and key is not None and isinstance(fields, dict):
            newest[key] = max(newest.get(key, ((0,), None)), ((batch, -page, -position), fields.get("homeworld")), key=lambda r: r[0])
    counts = {}
    for _, home in newest.values():
        tail = (home or "").rpartition("/")
        if tail[1] and tail[2].isascii() and tail[2].isdigit() and int(tail[2]) < 1 << 63:
            counts[int(tail[2])] = counts.get(int(tail[2]), 0) + 1
    return counts


def test_residents_stay_current_over_stops_and_repeats(spark, scratch_dir):
    rng = random.Random(5)
    homes = [f"https://example.org/planets/{i}" for i in range(1, 6)] + ["unknown", None, "x/12a", "x/7\n", f"x/{1 << 63}", "/3"]
    rows = [_row(str(rng.randrange(40)), batch, batch, place, rng.choice(homes)) for batch in range(1, 9) for place in range(30)]
    rows += [_row(None, 9, 1, 1, homes[0]), _row("1", 9, 1, 1, homes[0], "planets"), _row("2", 9, 1, 1, None, body='{"homeworld":"x/1"}]'), _row("3", 9, 1, 1, None, body="[1]")]
    rng.shuffle(rows)
    landed, folder = f"{scratch_dir}/landed", f"{scratch_dir}/residents"
    parts = [rows[:120], rows[120:] + rows[:50], [_row(str(i), 10, 1, 1, None) for i in range(40)]]
    for number, part in enumerate(parts):
        _land(spark, part, landed, files=3)
        residents.keep_residents(residents.record_stream(spark, landed, files_per_step=2), folder).awaitTermination()
        found = dict(map(tuple, residents.residents(spark, folder).collect()))
        assert found == _expected([row for rows_before in parts[: number + 1] for row in rows_before])
    assert found == {}
    # Nothing new has come, so another run changes nothing.
    residents.keep_residents(residents.record_stream(spark, landed), folder).awaitTermination()
    assert residents.residents(spark, folder).count() == 0
