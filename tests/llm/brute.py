"""Plain single-process versions of the corpus measures, for comparison on small rows."""

import math
import re
from collections import Counter
from itertools import permutations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def benchmark_hits(text, items, length=10):
    """Number of words, words hit, and the items with occurring windows."""
    words = ITEM_WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        own = ITEM_WORD.findall((item_text or "").translate(LOWER))
        n = min(length, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def personal_data(text):
    """Base spans (kind, start, end) in the order of kind, then start."""
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def without_repeats(texts, length):
    """For each text: bytes, removed bytes and runs, and the bytes outside strings found at another place."""
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if often[d[i : i + length]] > 1 for j in range(i, i + length)}
        runs = sum(j - 1 not in gone for j in gone)
        result.append((len(d), len(gone), runs, bytes(b for j, b in enumerate(d) if j not in gone)))
    return result


def shared_lines_dropped(docs, least_docs=3, least_chars=20):
    """For each (doc_id, text): lines, dropped lines and the text that stays."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = {}
    for doc_id, text in docs:
        for line in set(map(key, (text or "").split("\n"))):
            holders.setdefault(line, []).append(doc_id)
    often = {k: max(ids) for k, ids in holders.items() if len(k) >= least_chars and len(ids) >= least_docs}
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if often.get(key(line), doc_id) == doc_id]
        result.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def near_groups(codes, radius=3):
    """Smallest ID reachable from each ID over codes that differ in at most ``radius`` bits."""
    root = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if root[b] < root[a] and (codes[a] ^ codes[b]).bit_count() <= radius:
                    root[a], changed = root[b], True
    return root


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best_documents(docs, items, top=10):
    """``docs`` and ``items`` are lists of ID and text; returns (item, rank, document, score)."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    everything = sum(c.total() for _, c in counted)
    in_docs = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, own in counted:
            m = 25 + 75 * own.total() * len(counted) // everything
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * in_docs[t] + 1)))
                score += weight * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
            if score:
                scores.append((-score, doc_id))
        found += [(item, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return found


def filter_orders(docs, labels):
    """Apply the filters one after the other; ``docs`` has ID, text and language, ``labels`` ID, quality, toxic."""
    texts = [(i, t or "", lang or "") for i, t, lang in docs]
    smaller = {t: min(i for i, other, _ in texts if other == t) for _, t, _ in texts}
    fails = {
        "A": lambda i, t: len(WORD.findall(t)) < 100,
        "B": lambda i, t: 100 * len(set(WORD.findall(t))) < 80 * len(WORD.findall(t)),
        "C": lambda i, t: 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
        "D": lambda i, t: bool(re.search(r"[#$%&*|]", t)),
        "E": lambda i, t: smaller[t] < i,
    }
    good, toxic = ({i for i, *values in labels if values[n] == 1} for n in (0, 1))
    found = {}
    for part in {lang for *_, lang in texts}:
        own = [(i, {f for f, test in fails.items() if test(i, t)}) for i, t, lang in texts if lang == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [(i, failed) for i, failed in left if f not in failed]
                before = set(order[: step - 1])
                redundant = sum(f in failed and bool(failed & before) for _, failed in own)
                unique = sum(failed == {f} for _, failed in own)
                found[part, order, step] = (len(left), len(gone), redundant, unique, len(good & {*gone}), len(toxic & {*gone}))
                total[f] += len(gone)
        for (name, order, step), values in found.items():
            if name == part:
                found[name, order, step] = (*values, total[order[step - 1]])
    return found
