"""Quality counts against plain Python, and the language model against its own definition."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cartwright.llm.quality import count_runs, judge_quality, smoothed


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def prose(draw, n):
    return " ".join(draw.choice(["river", "stone", "cloud", "early", "walked", "under", "seven", "paper"]) + draw.choice("aeiou") for _ in range(n))


def test_counts_and_verdicts(make_docs, odd_texts):
    draw = random.Random(3)
    # The last text is made up as noise.
    noise = " ".join("".join(draw.choice("qxzjkvw#$0123456789") for _ in range(9)) for _ in range(80))
    texts = [*odd_texts, "a\nb\na\n\n \na", "x y z x y z", *(prose(draw, 90) for _ in range(60)), noise]
    rows = {r.doc_id: r for r in judge_quality(make_docs(texts)).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(t), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert not rows[len(texts) - 1].kept and all(rows[i].kept for i in range(len(texts) - 61, len(texts) - 1))
    assert judge_quality(make_docs([])).count() == 0


def test_a_few_strange_words_are_enough_for_rejection(make_docs):
    draw = random.Random(4)
    texts = [prose(draw, 90) for _ in range(200)]
    # Made-up noise: some words of the last texts are replaced by random letters.
    for k in (2, 3, 4, 5, 6, 8, 10):
        words = prose(draw, 90).split()
        for i in range(k):
            words[8 * i] = "".join(draw.choice("qxzjkvw") for _ in range(6))
        texts.append(" ".join(words))
    kept = {r.doc_id: r.kept for r in judge_quality(make_docs(texts)).collect()}
    assert all(kept[i] for i in range(200)) and not any(kept[i] for i in range(201, 207))


def test_probabilities_of_a_context_add_up_to_less_than_one(make_docs):
    draw = random.Random(5)
    model = smoothed(count_runs(make_docs([prose(draw, 300) for _ in range(5)])))
    total = [r[0] for r in model.groupBy("lang", F.shiftright("run", 8)).agg(F.sum("p").alias("p")).select("p").collect()]
    assert 0.2 < min(total) and max(total) < 1.0001
