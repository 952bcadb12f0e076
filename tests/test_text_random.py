"""City and tag rules agree between the Spark expressions and their SQL on random strings."""

import random

import duckdb
from pyspark.sql import functions as F

from placecraft.functions.text import city_from_address, place_tags
from placecraft.operators.catalogue import city_sql, tags_sql

# Random made-up text for the test, drawn from pieces that stress the rules:
# separators, Unicode spaces, digits of several scripts, marks, cased letters.
PIECES = [
    ",", ", ", " ,", "\t", "\n", " ", " ", " ", "  ", "-", "'", '"', ".", "&", "_",
    "7", "03", "10250", "௧", "෩", "²",
    "colombo", "GALLE", "ja", "ELA", "Road", "école", "ÉCOLE", "straße", "ǅ", "Ω",
    "வா", "ශ්", "́", "spa", "Bay", "bay", "tea", "Tours", "tour", "bbq", "inn",
    "herb", "Herbal", "surf", "pub", "wine", "gift", "food", "Thai", "sea", "x",
]


def _random_strings(n: int, seed: int):
    rng = random.Random(seed)
    out = [None, "", " ", ",", ", ,\t,"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 9))))
    return out


def test_city_and_tags_agree_with_sql(spark):
    values = _random_strings(400, 11)
    types = _random_strings(400, 12)
    rows = list(zip(range(len(values)), values, types))
    df = spark.createDataFrame(rows, "i int, address string, type string")
    got = {
        r.i: (r.city, list(r.tags))
        for r in df.select(
            "i",
            city_from_address(F.col("address")).alias("city"),
            place_tags(F.col("address"), F.col("type")).alias("tags"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, address VARCHAR, type VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
    city = city_sql("trim(address, ' ')")
    sql = f"SELECT i, {city} AS city, {tags_sql('address', 'type')} AS tags FROM t"
    expected = {i: (c, list(t)) for i, c, t in con.execute(sql).fetchall()}
    diff = [(values[i], types[i], got[i], expected[i]) for i in got if got[i] != expected[i]]
    assert not diff, diff[:5]
