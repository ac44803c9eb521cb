import hashlib
from collections import defaultdict

import pytest

from retailkit.llm.exact_dedup import copy_groups, drop_copies

ROWS = [
    (1, "same"), (2, "same"), (3, "Same"), (4, None), (5, ""), (6, " "), (None, "same"),
    (7, "alone"), (7, "alone"), (8, "x" * 300_000), (9, "x" * 300_000), (9, "other"), (None, "only"),
]


def expected(keep):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    pick = max if keep == "largest" else min
    stays = {t: pick([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    return [
        (i or 0, stays[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in ROWS
    ]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("fan_in", [2, 64])
def test_groups_equal_brute_force(documents, keep, fan_in):
    rows = copy_groups(documents(ROWS).repartition(7), keep=keep, fan_in=fan_in).collect()
    found = [(r.id or 0, r.keep_id, r.group_size, r.digest.hex()) for r in rows]
    assert sorted(found, key=str) == sorted(expected(keep), key=str)
    assert sum(r.kept for r in rows) == len({t or "" for _, t in ROWS})
    assert all(r.id == r.keep_id for r in rows if r.kept)


def test_drop_copies_keeps_one_row_per_text(documents):
    docs = documents(ROWS)
    kept = drop_copies(docs, keep="largest")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([
        (2, "same"), (3, "Same"), (5, ""), (6, " "), (7, "alone"), (9, "x" * 300_000), (9, "other"),
        (0, "only"),
    ])


def test_empty_table(documents):
    docs = documents(ROWS).limit(0)
    assert copy_groups(docs).count() == 0
    assert drop_copies(docs).count() == 0


def test_unknown_keep(documents):
    with pytest.raises(ValueError):
        copy_groups(documents(ROWS), keep="newest")
