"""Text operators against brute-force versions on small rows that the tests build.

All texts, credentials and addresses below are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer as LibraryTokenizer

from starforge.llm import (bpe, language, line_runs, personal_data, secret_scan, simhash,
                           source_mix)
from starforge.llm.queries import TOKENIZER_FILE
from starforge.llm.tagger import WINDOW, Tagger

DOCS = "doc_id long, text string, source string"


def invented(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


# --- mixing sources

def brute_targets(sizes, weights, most):
    """Share by weight; cut what is above its limit and share that again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {s: 0.0 for s in order}, float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        left = 0.0
        for s, more in part.items():
            over = max(0.0, target[s] + more - most * sizes[s])
            target[s], left = target[s] + more - over, left + over
            if over:
                open_.discard(s)
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_targets(spark, seed):
    rng = random.Random(seed)
    sources = ["a", "b", "Z", "é", None, "only-blanks"]
    rows = [(i, " " if s == "only-blanks" else invented(rng, rng.choice([1, 5, 40])), s)
            for i in range(400) for s in [rng.choices(sources, [60, 3, 9, 1, 5, 1])[0]]]
    rows += [(400, None, "a"), (401, "", None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    found = source_mix.draw_copies(docs).collect()
    again = source_mix.draw_copies(docs.repartition(5)).collect()
    assert Counter(found) == Counter(again)
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["size"] == len((r["text"] or "").split())
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    target = brute_targets(sizes, (1, 2, 3), 3)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
    for s, words in taken.items():
        assert abs(words - target[s]) <= 80


def test_mix_of_nothing_and_clashing_names(spark):
    assert source_mix.mix(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([(1, "a b", "s", 5, "x", "y", 2)],
                                 DOCS + ", copies int, tie string, layer string, start int")
    drawn = source_mix.draw_copies(docs).first()
    assert (drawn["copies"], drawn["tie"], drawn["start"]) == (1, "x", 2)


# --- tokens

ODD_TEXTS = [None, "", " \n\t ", "Hello, it's HERE<|endoftext|>and there", "ΑΣ ΣΑΣ İstanbul ß",
             "e\u0301a\u0308 \u1100\u1161 日本語テキスト ١٢٣ ½ 👩‍👩‍👧 \u00a0x\u2003y\u2028z",
             "a" * 5000, "xyz" * 3000 + "'s'll", "don't!!! ...we'LL 1234567", "\x00\x1f\x7f",
             "<|startoftext|><|endoftext|>", "ab" * 60 + " " + "q" * 101]


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = LibraryTokenizer.from_file(path)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("aeio nrst'ÉéßΣ1 2.,\n-_", k=200)) for _ in range(60)]
    tokens = bpe.Tokenizer(spark, path)
    rows = (spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
            .withColumn("ids", tokens.encode("text")).withColumn("back", tokens.decode("ids"))
            .withColumn("both", tokens.round_trip("text")).collect())
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)
        assert tuple(r["both"]) == (r["ids"], r["back"])


def test_every_character_is_read_as_the_library_reads_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library, own = LibraryTokenizer.from_file(path), bpe.WordBpe(path)
    codes = [c for c in [*range(0x34000), *range(0xE0000, 0xE0200)] if not 0xD800 <= c < 0xE000]
    for start in range(0, len(codes), 500):  # each stands in a word, alone and doubled
        text = " ".join(f"a{chr(c)}b {chr(c)}{chr(c)}." for c in codes[start:start + 500])
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(
            text, add_special_tokens=False).ids, hex(codes[start])


# --- repeated lines

def brute_without_repeats(docs, min_words):
    """Compare every run of lines with every earlier one."""
    places = [(d, i) for d, lines in enumerate(docs) for i in range(len(lines))]
    gone = set()
    for d, i in places:
        for length in range(1, len(docs[d]) - i + 1):
            run = docs[d][i:i + length]
            if sum(len(x.split()) for x in run) < min_words:
                continue
            if any((e, j) < (d, i) and docs[e][j:j + length] == run for e, j in places):
                gone.update((d, i + k) for k in range(length))
    return [[x for i, x in enumerate(lines) if (d, i) not in gone] for d, lines in enumerate(docs)]


@pytest.mark.parametrize("seed", range(2))
def test_repeated_lines_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = ["a b c", "d", "e f", "g h i j", "k l m n o p q", "r"]
    docs = [[rng.choice(pool) for _ in range(rng.randint(1, 9))] for _ in range(14)] + [
        ["a b c"] * 6, ["d"] * 9]
    rows = [(i, "\n".join(x), "s") for i, x in enumerate(docs)]
    found = line_runs.remove_repeated_lines(spark.createDataFrame(rows, DOCS), 6).collect()
    assert ([r["text"] for r in sorted(found)]
            == ["\n".join(x) for x in brute_without_repeats(docs, 6)])


def test_repeated_lines_on_odd_rows(spark):
    passage = "one two three\n\nfour five six"
    rows = [(1, f"x\n{passage}", "s"), (2, f" {passage} \ny", "s"), (3, None, "s"), (4, "", "s"),
            (5, "own text", "s"), (5, "own text", "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "doc")
    found = line_runs.remove_repeated_lines(docs, 6).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [rows[0][1], "\ny", None, "", "own text", "own text"]
    assert [r["lines_removed"] for r in found] == [0, 2, 0, 0, 0, 0]
    assert line_runs.remove_repeated_lines(docs.limit(0)).count() == 0


def test_single_repeated_lines_are_cut(spark):
    notice = "All rights reserved by the authors"
    rows = [(i, f"Notes\n{own}\n{notice}\nThe end", "s") for i, own in enumerate("abc")]
    found = line_runs.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id")
    # The notice and the two words after it are one repeated run.
    assert [r["text"] for r in found.collect()] == [rows[0][1], "Notes\nb", "Notes\nc"]


# --- languages

def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(i, invented(rng, 30, letters[x]), x) for i in range(240) for x in [rng.choice("abc") * 2]]
    train = spark.createDataFrame(rows[:160] + [(-1, None, "aa"), (-2, "12", "zz"), (-3, "x", None)],
                                  "i int, text string, lang string")
    model = language.train(train)
    assert model.languages == ["aa", "bb", "cc"]
    asked = spark.createDataFrame(rows[160:] + [(-1, None, ""), (-2, "12 !", ""), (-3, "", "")],
                                  "i int, text string, lang string")
    found = asked.withColumn("found", language.predict(spark, model, "text")).collect()
    right = [r["found"]["language"] == r["lang"] for r in found if r["i"] >= 0]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r["found"]["score"] <= 1 for r in found)
    assert {r["found"]["language"] for r in found if r["i"] < 0} == {"und"}
    assert language.train(train.limit(0)).predict("text") == ("und", 0.0)


def test_models_learn_from_distinct_texts(spark, monkeypatch):
    rows = [(f"call {i} {x}", x) for i in range(6) for x in ("aa", "bb") for _ in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    learnt = []
    monkeypatch.setattr(language, "fit", lambda texts, names, _: learnt.extend(zip(texts, names)))
    language.train(docs, 4)
    assert Counter(x for _, x in set(learnt)) == {"aa": 4, "bb": 4} and len(learnt) == 8
    read = []
    monkeypatch.setattr(personal_data, "formed_spans", lambda text: read.append(text) or [])
    personal_data.train_tagger(docs, 7)
    assert len(read) == len(set(read)) == 7


# --- secrets

def test_strong_secrets_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["token", "Secret", "API_KEY", "apikey", "=", ": ", '"', "'", " ", "AKIA", "AKIAABCDEFGH",
              "IJKLMNOP12", "0123456789abcdef", "deadbeef", "xyz", "ab", "\n", "ſecret", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=12))
        expected = [(m.start(), m.end(), "assign") for m in re.finditer(
            r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 6]
        expected += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text)
                     if len(m[0]) >= 20]
        expected += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.strong_spans(text) == expected


def test_weak_parts_need_their_complement():
    key = "Zx9Kq2Lw8Vb4Nm7Tr5Yp1Hd3"
    alone = f"see {key} and so on"
    assert secret_scan.scan(alone) == []
    text = f"user: anna, then {key} at https://db.example.com/x"
    assert [text[s:e] for s, e, _ in secret_scan.scan(text)] == [
        "user: anna", key, "https://db.example.com/x"]
    assert secret_scan.scan(f"user: anna {'. ' * 200} {key}") == []
    assert secret_scan.scan(None) == secret_scan.scan("") == []


@pytest.mark.parametrize("name, secret", [
    ("USER=anna", "DB_KEY=Zx9Kq2Lw8Vb4Nm7Tr5Yp1Hd3"),
    ("ACCESS_KEY_ID=ASIAMADEUP", "AWS_SECRET_ACCESS_KEY=Zx9Kq2Lw8Vb4Nm7Tr5Yp1Hd3/a+b"),
    ("AccountName=anna", "AccountKey=Zx9Kq2Lw8Vb4Nm7Tr5Yp1Hd3=="),
])
def test_unquoted_settings_are_linked(name, secret):
    # Made-up credentials, written as in environment files and connection strings.
    value = secret.partition("=")[2]
    for text in (f"MY_{name}\n{secret}\n", f"{secret};{name};"):
        assert sorted(text[s:e] for s, e, _ in secret_scan.scan(text)) == sorted([name, value])
    assert secret_scan.scan(secret) == []


# --- personal data

def plain_personal(text):
    """The patterns applied as they are written, without shortcuts."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19
                 and sum(sum(map(int, str(int(x) * (1 + i % 2)))) for i, x in enumerate(d[::-1]))
                 % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]",
                  lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15)}
    return [(*m.span(), kind) for kind, (pattern, holds) in rules.items()
            for m in re.finditer(pattern, text) if holds(m[0])]


def test_rewritten_spans_keep_their_place():
    text = "ann@example.com or 4111 1111-1111 1111, else +1 (555) 555-0199 and 10.0.0.1."
    spans = personal_data.formed_spans(text)
    other, moved = personal_data.rewritten(text, spans, np.random.default_rng(3))
    assert [k for *_, k in moved] == ["email", "card", "phone", "ip"]
    assert re.sub("[^a-z0-9]", "", other[slice(*moved[0][:2])]) == "annexamplecom"
    assert re.sub("[^0-9]", "", other[slice(*moved[1][:2])]) == "4111" + "1" * 12
    assert other[slice(*moved[3][:2])] == "10.0.0.1" and other.endswith(" and 10.0.0.1.")


def test_formed_personal_data_equals_plain_patterns():
    rng = random.Random(7)
    pieces = ["ann", "@", ".", "example.com", "-", " ", "10", "255", "256", "0001", "+1 (555) 555-01",
              "4111 1111 1111 1111", "4111111111111111", "7", "+", "é", "@@", "1.2.3.4", "%", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=9))
        assert personal_data.formed_spans(text) == plain_personal(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1 " * 60_000, "a@" * 100_000):
        personal_data.formed_spans(text)


def test_tagger_gradient():
    draw = np.random.default_rng(0)
    tagger = Tagger(3)
    windows = draw.integers(40, 60, (4, 12)).astype(np.uint8)
    tags = draw.integers(0, 3, (4, 12))
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}

    def loss():
        scores, _ = tagger._emissions(windows)
        moves, total, right = tagger.p["moves"], scores[0], 0
        for t in range(1, 12):
            total = np.logaddexp.reduce(total[:, :, None] + moves, axis=1) + scores[t]
        for t in range(12):
            right = right + scores[t][np.arange(4), tags[:, t]]
            if t:
                right = right + moves[tags[:, t - 1], tags[:, t]]
        return (np.logaddexp.reduce(total, axis=1) - right).mean()

    grads = tagger.gradient(windows, tags)
    for name, at in (("moves", (0, 1)), ("out", (3, 2)), ("back_own", (5, 40)), ("ahead_in", (2, 7)),
                     ("letters", (int(windows[0, 0]), 1)), ("ahead_bias", (20,))):
        value, step = tagger.p[name][at], 1e-3
        tagger.p[name][at] = value + step
        up = loss()
        tagger.p[name][at] = value - step
        down = loss()
        tagger.p[name][at] = value
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), rel=0.02, abs=1e-4)


def test_tagger_finds_what_patterns_miss(spark):
    rng = random.Random(11)

    def phone():
        return f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"

    texts = [f"{invented(rng, 12)} +1 {phone()} {invented(rng, 9)} {rng.randint(1, 99)}"
             for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",)], "text string")
    tagger = personal_data.train_tagger(docs)
    text = f"{invented(rng, 30)} +1 {phone()} {invented(rng, 12)}"
    assert tagger.decode(personal_data.windows_of(text)[1]).shape[1] == WINDOW
    [spans] = personal_data.find_all([text], tagger)
    assert [s for s in spans if s[3]] == [(*plain_personal(text)[0], True)]
    found = docs.select(personal_data.personal_spans(docs, "text", tagger).alias("s")).collect()
    assert sum(len(r["s"]) > 0 for r in found) == 300
    # New texts whose phone numbers no pattern finds, and new texts without any.
    odd = [f"{invented(rng, 30)} 1 {phone()} {invented(rng, 12)}" for _ in range(100)]
    held_out = personal_data.find_all(odd, tagger)
    assert sum([s[2:] for s in spans] == [("phone", False)] for spans in held_out) >= 90
    plain = [f"{invented(rng, 30)} {rng.randint(1, 99)} {invented(rng, 12)}" for _ in range(100)]
    assert sum(map(len, personal_data.find_all(plain, tagger))) <= 2
    assert personal_data.train_tagger(docs.limit(0)) is None
    assert personal_data.find_all([None, "", "no data"], tagger) == [[], [], []]


# --- SimHash

def brute_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(13)
    texts = [None, "", " \n", "One", "one two", "ONE TWO", "É é"]
    for _ in range(25):
        text = invented(rng, 120).split()
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 0, 1, 4])):
            text[rng.randrange(120)] = "zz"
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(100 - i, t, "s") for i, t in enumerate(texts)], DOCS)
    prints = {100 - i: brute_simhash(t) for i, t in enumerate(texts)}
    groups = brute_components(prints, [(a, b) for a in prints for b in prints
                                       if (prints[a] ^ prints[b]).bit_count() <= 3])
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == groups
    kept = simhash.keep_one_of_each(docs.withColumnRenamed("source", "gone"))
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_pairs_connect_all_links():
    draw = np.random.default_rng(2)
    a = draw.integers(0, 2 ** 63, 300, np.uint64)
    b = np.concatenate([a[:200] ^ np.uint64(5), draw.integers(0, 2 ** 63, 100, np.uint64)])
    node, root = simhash.near_pairs(a, b, 3)
    both = np.concatenate([a, b])
    low = brute_components(range(600), zip(node.tolist(), root.tolist()))
    for i in range(200):
        assert low[i] == low[300 + i]
    assert len(set(low.values())) == 400 and len(both) == 600
