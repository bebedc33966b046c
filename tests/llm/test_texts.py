"""Per-text operators against plain rules, on made-up texts."""

import hashlib
import re
from collections import Counter

import pandas as pd
import pytest

from stationflow.llm import decontamination, personal_data, quality_rules, secrets
from stationflow.llm.texts import PIECE_CHARS, per_text
from stationflow.session import fresh_dir


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_results_leave_the_task_in_small_groups(make_docs):
    length = PIECE_CHARS // 4
    docs = make_docs(["x" * length] * 20 + [None, ""]).coalesce(1)
    measure = per_text(lambda: lambda texts: pd.DataFrame({"size": [len(t or "") for t in texts], "together": len(texts)}), "size long, together long")
    found = docs.select(measure(docs["text"]).alias("m")).select("m.*").collect()
    assert [r["size"] for r in found] == [length] * 20 + [0, 0]
    assert max(r.together for r in found) == 4


# --- benchmark passages


def passage_rules(texts, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            part = split(passage)
            size = min(window, len(part))
            for a in range(len(part) - size + 1 if part else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == part[a : a + size]:
                        hit.update(range(b, b + size))
                        found |= {str(item)} if item is not None else set()
        out.append((len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)))
    return out


@pytest.mark.parametrize("per_pass", [10**6, 60])
def test_passages_equal_a_plain_search(spark, make_docs, odd_texts, per_pass, monkeypatch):
    long = "the quick brown fox jumps over the lazy dog and then it runs far away from the dog"
    items = [(1, long), (2, "Only three words"), (10, long.upper() + " again"), (None, "a null id"), (4, None), (5, ""), (1, long)]
    texts = [*odd_texts[:6], *odd_texts[7:20], f"So, {long}! {long}", "only THREE-words; a null id", long[:60], "only three", f"x {long} again"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    search = decontamination.find_passages
    monkeypatch.setattr(decontamination, "find_passages", lambda d, b, f: search(d, b, f, chars_per_pass=per_pass))
    rows = {r.doc_id: tuple(r)[1:] for r in decontamination.report_passages(make_docs(texts), benchmark).collect()}
    assert [rows[i] for i in range(len(texts))] == passage_rules(texts, items)


def test_contaminated_rows_go_and_columns_stay(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = make_docs(["say one two three", "one two", None, "one two"])
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontamination.report_passages(make_docs([]), benchmark).collect() == []


# --- quality rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdicts(make_docs, odd_texts):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [*odd_texts, good, good + " a | b" * 20, "same line\n" * 40, good.upper(), "# a\n\n#  \n \n# a\n x"]
    rows = {r.doc_id: r for r in quality_rules.judge_documents(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        measures = plain_measures(text)
        assert tuple(rows[i])[1:6] == measures
        assert rows[i].base_failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert not (rows[i].kept and rows[i].base_failed)
    n = len(odd_texts)
    assert [rows[n + k].kept for k in range(4)] == [True, False, False, False]


def test_rule_order_doesnt_change_what_is_kept(make_docs, odd_texts):
    docs = make_docs(odd_texts + [" ".join(f"word{i}" for i in range(60))])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(quality_rules.keep_good(docs, quality_rules.RULES[::-1]).collect())
    assert quality_rules.keep_good(make_docs([])).collect() == []


def test_cheap_rejections_come_first(make_docs):
    never = quality_rules.Rule("never", lambda t: False)
    order = quality_rules.order_rules(make_docs(["short"] * 200), [never, quality_rules.RULES[0]], fraction=1.0)
    assert [r.name for r in order] == ["too_short", "never"]


# --- personal data. All addresses and numbers are made up.

OPEN = "a.b@mail.example.com x@y..z 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8, 4111 1111 1111 1111, 4111111111111112 +1 (212) 555-0100 +12 a@b.c.@d.e"


def plain_finds(text):
    text, finds = text or "", []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) < 256, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                finds.append((m.start(), list(fits).index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f for *_, f in sorted(finds))


def test_open_finds_equal_plain_patterns(make_docs, odd_texts):
    texts = [*odd_texts, OPEN, "é" + OPEN * 3, "1" * 3000]
    rows = {r.doc_id: r for r in personal_data.report_personal_data(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i].base_sha256 == digest(plain_finds(text)) and rows[i].spans == plain_finds(text)
    assert (rows[len(odd_texts)].n_email, rows[len(odd_texts)].n_ip, rows[len(odd_texts)].n_card, rows[len(odd_texts)].n_phone) == (3, 3, 1, 1)


@pytest.mark.parametrize(
    "disguised, kind",
    [
        ("jane (at) example [dot] com", "email"),
        ("jane.doe at mail dot example dot org", "email"),
        ("jаne@exаmple.com", "email"),
        ("jane​@example.com", "email"),
        ("１０.0.0.1", "ip"),
        ("plus four nine one seven six five five five one two three", "phone"),
        ("four one one one 1111 1111 1111", "card"),
    ],
)
def test_disguised_data_is_found_at_its_place(disguised, kind):
    text = f"Ünd so: {disguised}, see"
    _, hidden = personal_data.find_personal_data(text)
    assert (kind, 8, 8 + len(disguised)) in hidden


def test_clean_prose_has_no_disguised_data():
    for text in ("look at example.com. Then stop", "one two three and a dot here", "un un un, at home", "x < at > y"):
        assert personal_data.find_personal_data(text) == ([], [])


def test_masking_keeps_rows_and_columns(make_docs):
    docs = make_docs(["mail a@b.cc or c (at) d (dot) ee now", None, "", "plain"])
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["mail [EMAIL] or [EMAIL] now", None, "", "plain"]


# --- secrets. All credentials are made up.

KEYS = 'é Token = "abcdefgh1" password: short token=secret: abcdefgh12 api-key=x api_KEY:\'1234567.=\' AKIAABCDEFGHIJKL0 AKIA12 ' + "0af" * 12


def plain_secrets(text):
    text, finds = text or "", []
    rules = {
        "assign": (r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    for order, (kind, (pattern, group, least)) in enumerate(rules.items()):
        finds += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f for *_, f in sorted(finds))


def test_secrets_equal_plain_patterns(spark, make_docs, odd_texts):
    texts = [*odd_texts, KEYS, KEYS, KEYS[5:], "👍 " + KEYS * 40]
    rows = {r.doc_id: r for r in secrets.report_secrets(make_docs(texts), fresh_dir(spark, "ledger")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].spans == plain_secrets(text) and rows[i].base_sha256 == digest(plain_secrets(text))
    assert (rows[len(odd_texts)].n_assign, rows[len(odd_texts)].n_access, rows[len(odd_texts)].n_hex) == (2, 1, 1)


def test_only_unseen_contents_and_rules_are_scanned(spark, make_docs):
    ledger = fresh_dir(spark, "ledger")
    size = lambda: secrets.read_ledger(spark, ledger).count()
    secrets.update_ledger(make_docs([KEYS, KEYS, None]), ledger)
    assert size() == 6  # two contents, three rules
    secrets.update_ledger(make_docs([KEYS, "new"]), ledger)
    assert size() == 9
    changed = [secrets.SecretRule("hex", "[0-9a-f]{36,}", version=2), *secrets.RULES[:2]]
    found = secrets.find_secrets(make_docs([KEYS]), ledger, ["doc_id"], changed).first()
    assert size() == 10 and len(found.finds) == 4
    assert secrets.report_secrets(make_docs([]), fresh_dir(spark, "ledger")).collect() == []
