"""Documents invented for the tests: copies, shared passages, nulls, empty and long texts."""

import random

WORDS = ["ba", "ce", "dio", "fu", "gam", "hel", "ino", "jur", "kas", "lom", "Ärger", "né", "out.", "pa,"]


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + chance.choice(WORDS) + str(chance.choice(WORDS)) for _ in range(n))


def texts() -> dict[int, str | None]:
    shared = prose(99, 30)
    near = prose(5, 200).split(" ")
    rows = {i: prose(i, 40 + i) for i in range(1, 12)}
    rows |= {20: None, 21: "", 22: "  \n\t ", 23: "one", 24: "one", 25: "two words"}
    rows |= {30: prose(1, 41), 31: prose(2, 10) + " " + shared, 32: shared + "\n" + prose(3, 9), 33: shared * 3}
    rows |= {40 + k: " ".join(near[:k] + ["changed"] + near[k + 1 :]) for k in range(0, 12, 3)}
    rows |= {60: prose(60, 30_000), 61: "a" * 500, 62: "a" * 300}
    return rows


def documents(spark, rows=None):
    """The rows with columns whose names the library uses itself."""
    rows = texts() if rows is None else rows
    data = [(i, t, None, "s", -1, "x") for i, t in rows.items()]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, part int, size string")
