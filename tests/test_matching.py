"""Suggested plan lines against a comparison of every line with every plan line of its project."""

import random
import re

import pytest

from costgrid.plans.suggestions import most_similar_lines

WORDS = ["steel", "façade", "glass", "door", "2", "цех", "wall", "of"]


def plain_match(line, candidates):
    own = set(re.findall(r"[^\W_]+", line[2] or ""))
    scored = []
    for project, category, item in candidates:
        words = set(re.findall(r"[^\W_]+", item or ""))
        if project == line[0] and own & words:
            elsewhere = (category or "\0").lower() != (line[1] or "\0").lower()
            scored.append((-len(own & words) / len(own | words), elsewhere, item, category))
    if not scored:
        return None, None, 0.0
    distance, _, item, category = min(scored)
    return category, item, -distance


@pytest.mark.parametrize("frequent", [0, 2, 1000])
def test_suggestions_equal_a_full_comparison(spark, frequent):
    pick = random.Random(frequent)

    def rows(n):
        return [(pick.choice("AB"), pick.choice(["Hard", "HARD", "Soft"]),
                 pick.choice([" ", "-", "_"]).join(pick.choices(WORDS, k=pick.randrange(5)))) for _ in range(n)]

    plan = rows(120)
    lines = [*{*rows(150), ("A", None, "steel"), ("A", "Hard", None), ("C", "Hard", "steel"), (None, "Hard", "steel")}]
    schema = "project_uuid string, category string, line_item string"
    found = most_similar_lines(spark.createDataFrame(lines, schema),
                               spark.createDataFrame([*plan, ("A", "Hard", None)], schema), frequent).collect()
    assert {tuple(r) for r in found} == {(*line, *plain_match(line, plan)) for line in lines} and len(found) == len(lines)
