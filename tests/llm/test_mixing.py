import random
import re
from collections import Counter, defaultdict

import pytest

from retailkit.llm.mixing import mix_sources, plan_mix


def corpus(sizes):
    """Documents of the given numbers of words by source."""
    rows, doc_id = [], 0
    for source, lengths in sizes.items():
        for length in lengths:
            rows.append((doc_id, " ".join(["word"] * length), None, source))
            doc_id += 1
    return rows


def dealt(sizes, weights, share, limit):
    """Targets found by dealing the excess again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    words = {s: sum(n) for s, n in sizes.items()}
    left, target, open_ = share * sum(words.values()), dict.fromkeys(names, 0.0), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        part = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s in list(open_):
            target[s] += part[s]
            if target[s] >= limit * words[s]:
                left += target[s] - limit * words[s]
                target[s] = limit * words[s]
                open_.discard(s)
    return target


def sizes():
    draw = random.Random(4)
    made = {f"s{k}": [int(draw.paretovariate(1.2)) + 3 for _ in range(60)] for k in range(7)}
    made[None] = [5] * 40
    made["é"] = [0, 0]
    made["big"] = [4] * 600 + [900]
    return made


def test_targets_and_taken_words(documents):
    expected = dealt(sizes(), [5, 2, 1], 1.5, 2)
    rows = plan_mix(documents(corpus(sizes())), [5, 2, 1], share=1.5, max_repeats=2).collect()
    assert len(rows) == sum(map(len, sizes().values()))
    taken, longest = Counter(), defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(expected[r.source])
        assert r.source_size == sum(sizes()[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 2 * longest[source] + 1


def test_reruns_agree_whatever_the_partitions(documents):
    docs = documents(corpus(sizes()))
    once = plan_mix(docs, [1, 3], seed=9).select("id", "copies").collect()
    again = plan_mix(docs.repartition(11), [1, 3], seed=9).select("id", "copies").collect()
    assert sorted(once) == sorted(again)


def test_mix_repeats_whole_rows(documents):
    rows = corpus({"a": [3, 4, 5] * 9, "b": [6] * 9}) + [(0, "word word word", None, "a"), (None, None, None, "a")]
    docs = documents(rows)
    mixed = mix_sources(docs, [1], share=1.2)
    assert mixed.columns == docs.columns
    plan = Counter()
    for r in plan_mix(docs, [1], share=1.2).collect():
        plan[r.id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +plan


def test_odd_tables(documents):
    assert plan_mix(documents([(1, "a")]).limit(0), [1]).count() == 0
    assert mix_sources(documents([(1, "a")]).limit(0), [1]).count() == 0
    rows = plan_mix(documents([(1, None), (2, " \t")]), [1]).collect()
    assert [(r.size, r.target, r.copies) for r in rows] == [(0, 0, 0)] * 2


def test_sizes_count_words_between_ascii_white_space(documents):
    text = "a  b\tc\x0bd\xa0e\x1cf\n"
    row = plan_mix(documents([(1, text)]), [1]).first()
    assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", text)) == 4
