"""Texts, addresses, card and account numbers are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from pumpwatch.llm.personal_data import personal_data
from pumpwatch.llm.quality_net import CHUNK, text_chunks, train
from pumpwatch.llm.quality_rules import FEATURES, judge_texts, learn_rules
from pumpwatch.llm.url_reputation import domain_and_suffix, judge_urls

SCHEMA = "doc_id long, text string"


def found(table, text):
    row = personal_data(table([(1, text)], SCHEMA, wide=["email", "id"])).first()
    return [(s["kind"], text[s["start"]:s["end"]]) for spans in row[1:] for s in spans]


def test_personal_data(table):
    text = ("日本 a.b@x-y.org, c@d.ee_f@g.hh 1.2.3.255 1.2.3.256 1.2.3.4.5.6.7.8, 4111 1111 1111 1111; 4111 1111 1111 1112 "
            "+49 (30) 123-456. +1 2 IBAN: GB82 WEST 1234 5698 7654 32 GB83 WEST 1234 5698 7654 32 token = 0123456789abcdef0123456789abcdef")
    assert found(table, text) == [
        ("email", "a.b@x-y.org"), ("email", "c@d.ee"), ("email", "_f@g.hh"), ("ip", "1.2.3.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-456"), ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("secret", "0123456789abcdef0123456789abcdef")]


def test_identity_numbers_need_their_checksum_and_weak_ones_a_word_nearby(table):
    text = ("12345678Z 12345678A 1 85 05 78 006 084 91, 1 85 05 78 006 084 92; 490154203237518 here, and much further on than forty characters "
            "IMEI 490154203237518 and 490154203237519. 943 476 5919 is a patient; then again far away from any such word at all, 943 476 5919")
    assert found(table, text) == [("device", "490154203237518"), ("nhs", "943 476 5919")]
    assert found(table, "DNI 12345678Z, DNI 12345678A") == [("dni", "12345678Z")]
    assert found(table, "n° INSEE 1 85 05 78 006 084 91, 1 85 05 78 006 084 92") == [("nir", "1 85 05 78 006 084 91")]


def test_base_kinds_equal_a_plain_search(table):
    draw = random.Random(8)
    parts = ["a.b", "@", "x-y", ".", "org", "1", "23", "255", "256", "4111 1111 1111 1111", "+", "(30)", "-", " ", "\n", "é", "日", "0", "%", "41111111"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
                "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(1500)]
    rows = personal_data(table(list(enumerate(texts)), SCHEMA)).collect()
    for row in rows:
        for kind, pattern in patterns.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, texts[row["id"]]) if valid(kind, m[0])]
            assert [(s["start"], s["end"]) for s in row[kind]] == want, (kind, texts[row["id"]])


def test_personal_data_in_odd_texts(table):
    long = "1" * 200_000 + " " + "a" * 200_000 + "." * 1000 + "a." * 20_000
    rows = [(1, None), (2, ""), (2, ""), (None, "x@y.zz"), (3, long)]
    got = personal_data(table(rows, SCHEMA)).collect()
    assert sorted(sum(len(spans) for spans in row[1:]) for row in got) == [0, 0, 0, 0, 1]
    assert personal_data(table([], SCHEMA)).count() == 0


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(table):
    texts = [None, "", " \n ", "a b\na b\n\n\n c|<>d", "a " * 9, "a " * 8, "x y z " * 40, " ".join(map(str, range(50))) + " " + " ".join(map(str, range(20, 29))),
             "日本 #é\x1cb " * 3]
    got = judge_texts(table(list(enumerate(texts)), SCHEMA, wide=["counts", "rule"]), []).collect()
    assert {r["id"]: tuple(r["counts"]) for r in got} == {k: counts(text) for k, text in enumerate(texts)}


def test_learned_rules_find_a_planted_rule():
    values = np.random.default_rng(1).random((2000, len(FEATURES)))
    bad = (values[:, 0] > 0.7) & (values[:, 3] < 0.5)
    rules = learn_rules(values, bad)
    caught = np.logical_or.reduce([np.logical_and.reduce([c.holds(values) for c in rule]) for rule in rules])
    assert (caught & bad).sum() > 0.9 * bad.sum() and (caught & ~bad).mean() < 0.02
    assert learn_rules(values[:0], bad[:0]) == []


def test_net_learns_and_covers_whole_texts():
    draw = np.random.default_rng(1)
    texts = [bytes(draw.integers(97, 123, 900).astype(np.uint8)) + b"###" * (k % 2) * 20 for k in range(120)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    chunks, first = text_chunks(data, offsets)
    assert bytes(chunks[first[2]].astype(np.uint8)) == texts[2][:CHUNK]
    examples = list(zip([1 - k % 2 for k in range(120)], np.split(chunks, first[1:])))
    net = train(examples[:80], steps=200)
    right = [(net.probabilities(net.pooled(c), np.array([0]))[0] > 0.5) == label for label, c in examples[80:]]
    assert np.mean(right) > 0.9


def test_url_rules_and_reputation(table):
    urls = ["http://A.example.net/en/x?q", "http://example.net/de", "https://example.com/de/1", "x://sub.org/fr/", "http://net", "nothing", None,
            "http://example.com/dex"] + ["http://bad.info/p"] * 60 + ["http://good.info/p"] * 60
    pages = table(list(enumerate(urls)), "page_id long, url string", wide=["host", "rule"])
    labels = table([(k, 0 if 8 <= k < 68 else 1) for k in range(128)], "doc_id long, quality int")
    got = {r["id"]: r for r in judge_urls(pages, labels).collect()}
    assert [got[k]["rule"] for k in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert got[0]["host"] == "a.example.net" and got[0]["path"] == "/en/x" and (got[6]["host"], got[6]["path"]) == ("", "")
    assert got[10]["verdict"] == "block" and got[100]["verdict"] == "allow" and got[6]["verdict"] == "allow"
    assert {r["host"]: r["verdict"] for r in judge_urls(pages, labels.where("quality = 1")).collect()}["bad.info"] == "allow"
    assert judge_urls(pages.limit(0), labels).count() == 0 and judge_urls(pages, labels.limit(0)).count() == len(urls)


def test_reputation_limit_follows_the_overall_share(table):
    """Three in four pages of the whole are good, but only half of one host's: that host is blocked, though half is not little."""
    share = {"half.example.org": 2, "a.fine.org": 10, "b.fine.org": 10, "fine.co.uk": 10, "new.org": None}
    urls = [(f"http://{host}/{k}", None if every is None else int(k % every > 0)) for host, every in share.items() for k in range(400)]
    pages = table([(k, url) for k, (url, _) in enumerate(urls)] * 2, "page_id long, url string")
    labels = table([(k, good) for k, (_, good) in enumerate(urls)], "doc_id long, quality int")
    got = judge_urls(pages, labels, rules=())
    assert got.count() == 2 * len(urls)
    assert {(r["host"], r["verdict"]) for r in got.collect()} == {(host, "block" if host.startswith("half") else "allow") for host in share}


def test_registered_domains(table):
    hosts = table([(h,) for h in ("www.a.co.uk", "a.b.org", "com", "co.uk", "x.y.de", "")], "host string")
    got = hosts.select(*domain_and_suffix(hosts["host"])).collect()
    assert [tuple(r) for r in got] == [("a.co.uk", "co.uk"), ("b.org", "org"), ("com", "com"), ("co.uk", "co.uk"), ("y.de", "de"), ("", "")]
