"""Conversation repair, repeated lines and the filter audit against brute force; all texts are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from aerolens.llm import chat_repair, filter_audit, repeated_lines

random.seed(11)
VISIBLE = r"[^\x20\x09-\x0D]"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest_repair(rows):
    """Dijkstra over (turns used, last role): least cost, then least edits in ASCII order."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(VISIBLE, text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return Counter(faults), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        for r in NEXT[last].replace("s", ""):
            heapq.heappush(heap, (cost + 2, audit + "I", i, r, (*out, NAMES[r] + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                if role[:1] and role[0] in NEXT[last]:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))
                for r in NEXT[last].replace("s", ""):
                    heapq.heappush(heap, (cost + cut + 2, audit + "R", i + 1, r, (*out, f"{NAMES[r]}:{text}")))


def test_repair_is_the_cheapest_also_for_conversations_in_parts(spark, monkeypatch):
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No", "So?", "", None, " \n", "Well, well.", "ok!\t"]
    rows = [(c, random.choice([None, t, t, t + t % 2]), random.choice(roles[:2] * 3 + roles), random.choice(texts) if c % 3 else f"Line {t}.")
            for c in range(40) for t in range(c % 14)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as fault")
    ids = spark.range(41).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: r for r in chat_repair.repair_report(turns, ids).collect()}
    conversations = defaultdict(list)
    for c, turn, role, text in rows:
        conversations[c].append((turn, role or "", text or ""))
    assert len(got) == 41
    for c in range(41):
        own = sorted(conversations[c], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, cost, audit, sha = cheapest_repair(own)
        numbers = {t for t, _, _ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert tuple(got[c])[1:] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                                     faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, sha)
    monkeypatch.setattr(chat_repair.repair_edits, "__defaults__", (3,))  # parts of three turns
    assert {r.conv_id: r for r in chat_repair.repair_report(turns, ids).collect()} == got


def test_repeated_lines_stay_in_one_document(spark):
    common = ["Common menu entry number %d, quite long" % i for i in range(6)]
    texts = [None, "", "\n", "\n".join(common)] + [
        "\n".join(random.choice([f"own line {i} {k} " + "x" * 40, "short", *(c.upper() + " \t" for c in common), *common]) for k in range(12))
        for i in range(40)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, keep string")
    kept = repeated_lines.kept_lines(docs, min_chars=20, min_docs=5).persist()
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs, kept).collect()}
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[line.strip().lower()].add(i)

    def stays(i, line):
        key = line.strip().lower()
        return len(key) < 20 or len(holders[key]) < 5 or i == max(holders[key])

    want = {i: t if t is None else "\n".join(x for x in t.split("\n") if stays(i, x)) for i, t in enumerate(texts)}
    assert got == want and {r.doc_id: r.n_lines for r in kept.collect()} == {i: (t or "").count("\n") + 1 for i, t in enumerate(texts)}


def test_lines_across_partition_edges_are_decided_together():
    import pyarrow as pa

    rows = sorted((line, 0, -doc, pos) for line in range(12) for doc in range(random.choice([1, 3, 4, 5, 6, 9])) for pos in range(random.choice([1, 2])))
    docs = Counter((line, doc) for line, _, doc, _ in rows)
    want = {(-doc, line, pos) for line, _, doc, pos in rows if doc != min(d for x, d in docs if x == line) and sum(x == line for x, _ in docs) >= 5}
    for _ in range(30):
        cuts = sorted(random.sample(range(len(rows)), 4))
        # A document's copies of a line always share a partition.
        cuts = [c for c in cuts if rows[c][:3] != rows[c - 1][:3]]
        decided, open_rows, edges = set(), [], defaultdict(lambda: [0, -1])
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            part = [(line, low, -doc, pos) for line, low, doc, pos in rows[a:b]]
            size = random.choice([1, 2, 5, 50])
            batches = [pa.RecordBatch.from_pylist([dict(zip("abcd", r)) for r in part[i:i + size]]) for i in range(0, len(part), size)]
            for batch in repeated_lines._mark(5)(iter(batches)):
                for high, _, doc, pos, n in zip(*(c.to_pylist() for c in batch.columns)):
                    if pos is None:
                        edges[high] = [edges[high][0] + n, max(edges[high][1], doc)]
                    elif n is None:
                        decided.add((doc, high, pos))
                    else:
                        open_rows.append((doc, high, pos))
        decided |= {(d, h, p) for d, h, p in open_rows if edges[h][0] >= 5 and d != edges[h][1]}
        assert decided == want


def test_filter_audit_counts_every_order(spark):
    base = ["One short text.", "word " * 60, " ".join(f"w{i}" for i in range(70)), "LOUD " * 3 + " ".join(f"v{i}" for i in range(60)), "a | b", "", None]
    docs = [(i, base[i % 7] if i % 4 else base[2], ["a", None][i % 2], "x") for i in range(60)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, failed string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(df, known).collect()}
    first, judged, want = {}, {i: (q, t) for i, q, t in labels}, defaultdict(lambda: [0] * 6)
    for i, text, source, _ in docs:
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first.setdefault(text, i) < i}
        good, toxic = judged.get(i, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            alive = True
            for step, name in enumerate(order, 1):
                row = want[source or "", order, step]
                removed = alive and fails[name]
                alive &= not removed
                for k, n in enumerate((alive, removed, fails[name] and not removed, fails[name] and sum(fails.values()) == 1,
                                       removed and good, removed and toxic)):
                    row[k] += int(n)
    shares = Counter()
    for (part, order, step), row in want.items():
        shares[part, order[step - 1]] += row[1]
    assert got == {(part, order, step): (*row, shares[part, order[step - 1]]) for (part, order, step), row in want.items()}


def test_term_matrix_holds_every_count(spark):
    from pyspark.sql import functions as F

    texts = ["b a b", "", None, "ç a\n\tç ç", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    with filter_audit.workspace(spark, "test") as space:
        matrix, dictionary = filter_audit.term_matrix(docs, F.struct("doc_id"), space)
        words = {r.id: r.word for r in dictionary.collect()}
        shards = matrix.collect()
    import numpy as np

    got = {}
    for s in shards:
        offsets, columns, counts = (np.frombuffer(x, t) for x, t in ((s.offsets, np.int64), (s.columns, np.int64), (s.counts, np.int32)))
        for d, a, b in zip(s.documents, offsets, offsets[1:]):
            got[d.doc_id] = {words[c]: n for c, n in zip(columns[a:b].tolist(), counts[a:b].tolist())}
    assert got == {i: dict(Counter((t or "").split())) for i, t in enumerate(texts)} and len(set(words.values())) == len(words) == 4


def test_term_matrix_sums_its_rows_in_one_python_step(spark):
    from pyspark.sql import functions as F

    texts = ["b a b", "", None, "ç a\n\tç ç", "x " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    with filter_audit.workspace(spark, "test") as space:
        rows = filter_audit.term_matrix(docs, F.col("doc_id"), space)[0].select(F.inline(F.arrays_zip("documents", "n_words", "n_distinct")))
        assert rows._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
        got = {r.documents: (r.n_words, r.n_distinct) for r in rows.collect()}
    words = [(t or "").split() for t in texts]
    assert got == {i: (len(w), len(set(w))) for i, w in enumerate(words)}


def test_counting_words_takes_little_memory(monkeypatch):
    import tracemalloc
    from types import SimpleNamespace

    import pyarrow as pa

    monkeypatch.setattr(filter_audit, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    docs = pa.array([" ".join(f"w{(i * 37 + k * k) % 5000}" for k in range(600)) for i in range(1000)])
    batch = pa.RecordBatch.from_arrays([docs, pa.array(range(1000))], ["text", "document"])
    tracemalloc.start()
    try:
        assert sum(len(shard.column(1)[0]) for shard in filter_audit._build_shards(iter([batch]))) == 1000
        assert tracemalloc.get_traced_memory()[1] < 6 * docs.nbytes
    finally:
        tracemalloc.stop()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repeated_lines.kept_lines(docs).count() == chat_repair.repair_report(turns, turns).count() == 0
    assert filter_audit.audit_filters(docs, docs.selectExpr("doc_id", "1 as quality", "0 as toxic")).count() == 0
