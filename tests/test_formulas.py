import math
import random

from kestrel.operators import formulas
from kestrel.plans import signals
from tests.oracle import assert_same


def _values(spark, sheets):
    cells = spark.createDataFrame([(s, n, t) for s, cells in sheets.items() for n, t in cells.items()],
                                  "sheet long, cell string, typed string")
    return {(r.sheet, r.cell): r.value for r in formulas.cell_values(cells, "sheet", "cell", "typed").collect()}


def _same(found, expected):
    assert found.keys() == expected.keys()
    wrong = {k: (found[k], v) for k, v in expected.items() if not (found[k] == v or (math.isnan(found[k]) and math.isnan(v)))}
    assert not wrong


def test_terms_and_operators(spark):
    nan, inf = math.nan, math.inf
    typed = {"3.5": 3.5, " \t7 ": 7.0, "1e3": 1000.0, "-2": -2.0, "2 + 3": 5.0, "2 - 3": -1.0, "2  *  3": 6.0, "1 / 4": 0.25,
             "1 / 0": inf, "-1 / 0": -inf, "1 / -0": -inf, "0 / 0": nan, "": nan, "   ": nan, "2 +": nan, "+ 2 3": nan, "(1)": nan,
             "1 % 2": nan, "1d": nan, "NaN": nan, "1 + 2 + 3": nan, "2+3": nan, "unknown": nan, "1 + A": nan, "Infinity": nan,
             ".5": 0.5, "1e999": inf}
    found = _values(spark, {1: {f"cell{n}": text for n, text in enumerate(typed)} | {"nothing": None}})
    _same(found, {(1, f"cell{n}"): value for n, value in enumerate(typed.values())} | {(1, "nothing"): nan})


def test_chains_cycles_and_missing_cells(spark):
    names = ["".join(chr(97 + int(d)) for d in str(n)) for n in range(25)]
    chain = {a: f"{b} + 1" for a, b in zip(names, names[1:])} | {names[-1]: "100"}
    loops = {"x": "y", "y": "z * 2", "z": "x", "self": "self", "on": "1 + x", "gone": "missing", "after": "gone / 2", "fine": "2"}
    nan = math.nan
    found = _values(spark, {1: chain, 2: loops})
    _same(found, {(1, name): 100.0 + 24 - at for at, name in enumerate(names)}
          | {(2, name): 2.0 if name == "fine" else nan for name in loops})


def test_random_sheets(spark):
    draw, names = random.Random(6), "abcdefgh"
    sheets = {sheet: {name: draw.choice([f"{draw.choice(names)} {draw.choice('+-*/')} {draw.choice([*names, '3'])}",
                                         draw.choice(names), str(draw.randint(-3, 3)), "1.5"]) for name in names}
              for sheet in range(60)}

    def value(cells, name, above=()):
        if name in above or name not in cells:
            return math.nan
        terms = [value(cells, part, (*above, name)) if part.isalpha() else float(part) for part in cells[name].split()[::2]]
        if len(terms) == 1:
            return terms[0]
        left, right = terms
        operator = cells[name].split()[1]
        if operator == "/":
            return left / right if right else left * math.copysign(math.inf, right)
        return {"+": left + right, "-": left - right, "*": left * right}[operator]

    _same(_values(spark, sheets), {(s, name): value(cells, name) for s, cells in sheets.items() for name in cells})


def test_job_matches_duckdb(spark, sf001):
    assert_same(signals.sheet_cell_values(spark, sf001), signals.SHEET_CELL_VALUES_SQL, sf001)
