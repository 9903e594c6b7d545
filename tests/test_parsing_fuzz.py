"""Text parsing against a plain-Python statement of the same rules, on random strings."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlens import functions as LF

ALPHABET = "0123456789" * 4 + "-./ :T\t,aé₵" + " " * 3


def python_amount(text):
    if text is None:
        return Decimal("0.00")
    t = text.strip(" \t\n\r\x0b\x0c")
    if t == "":
        return Decimal("0.00")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    q = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def python_date(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def random_texts(seed, n):
    rnd = random.Random(seed)
    out = [None, "", " ", "\t7.5\n", "-0.00", "0.005", "-0.005", "9999999999999999.99", "10000000000000000"]
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.4:
            whole = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
            frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 5)))
            s = ("-" if rnd.random() < 0.2 else "") + whole + ("." + frac if frac or rnd.random() < 0.1 else "")
            s = " " * rnd.randint(0, 2) + s + " " * rnd.randint(0, 2)
        elif kind < 0.7:
            s = f"{rnd.randint(0, 2100):04d}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}"
            if rnd.random() < 0.2:
                s = " " + s + " "
        else:
            s = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12)))
        out.append(s)
    return out


def test_amounts_and_dates_follow_the_rules(spark):
    texts = random_texts(11, 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", LF.parse_amount(F.col("t")).alias("a"), LF.parse_iso_date(F.col("t")).alias("d")).collect()
    by_id = {r["i"]: r for r in got}
    bad = [(t, by_id[i]["a"], python_amount(t)) for i, t in enumerate(texts) if by_id[i]["a"] != python_amount(t)]
    assert not bad, bad[:10]
    bad = [(t, by_id[i]["d"], python_date(t)) for i, t in enumerate(texts) if by_id[i]["d"] != python_date(t)]
    assert not bad, bad[:10]
