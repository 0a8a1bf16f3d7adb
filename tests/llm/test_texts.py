"""Quality rules, surrogates and the language model on small documents."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import latent_lm, quality_rules, surrogates


def _measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements(spark, rows, documents):
    """Against plain Python, with passages that repeat and overlap themselves."""
    loop = "a b c d e f g h i " * 3
    more = [(1000 + i, t) for i, t in enumerate([loop, "x " * 12, loop + "tail | # $", "a\n a\na\n\n\nb a\na"])]
    texts = documents.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = quality_rules.measured(texts).collect()
    assert len(found) == len(rows) + len(more)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(r.text)


@pytest.mark.parametrize("policy", ["v1", "v2"])
def test_policies_and_ablation(documents, rows, policy):
    ledger = quality_rules.with_failures(quality_rules.measured(documents)).select("failed")
    places = {rule: i for i, rule in enumerate(quality_rules.RULES) if rule in quality_rules.POLICIES[policy]}
    bits = [r.failed & sum(1 << i for i in places.values()) for r in ledger.collect()]
    found = {r.rule: r for r in quality_rules.ablation(ledger, policy).collect()}
    assert set(found) == set(places)
    for rule, i in places.items():
        assert found[rule].failing == sum(b >> i & 1 for b in bits)
        assert found[rule].only_this == bits.count(1 << i)
        assert found[rule].rejected == sum(b > 0 for b in bits)
    passing = quality_rules.passing(documents, policy)
    assert passing.columns == documents.columns and passing.count() == bits.count(0)


def test_scripts_without_blanks(spark):
    """Made-up texts: long ones pass in any script, short ones in none."""
    signs = "".join(chr(0x4E00 + i * 37 % 20000) for i in range(3000))
    thai = "".join(chr(0x0E01 + i * 7 % 40) for i in range(400))
    texts = [signs, "。".join(signs[i:i + 30] for i in range(0, 900, 30)), thai, signs[:30], "x" * 3000, "word " * 3]
    found = quality_rules.passing(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "v2")
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]


#: Invented entities of each kind; none belongs to anyone.
ENTITIES = ["anna.b7@mail.example.com", "+1 (614) 555-0101", "203.0.113.77", "4000 1234 5678 9010", "Frau Muster", "Mr. John Sample",
            "Г-жа Иванова", "04dbebab91ab85687d33eeaaf9ac699e1188f962"]


def test_surrogates(spark):
    lines = [(i, f"See {a}, then {b}.", i) for i, (a, b) in enumerate(itertools.permutations(ENTITIES, 2))]
    lines += [(900, None, 0), (901, "", 0), (902, "nothing 12 to 3.5 see", 0), (903, ENTITIES[0].upper(), 0), (903, ENTITIES[0].upper(), 0)]
    documents = spark.createDataFrame(lines, "doc_id long, text string, n_replaced long")
    found = surrogates.with_surrogates(documents, "key").collect()
    assert len(found) == len(lines)
    given: dict[str, set] = {}
    for r in found:
        if r.doc_id < 900:
            (_, text, _), parts = lines[r.doc_id], re.fullmatch(r"See (.*), then (.*)\.", r.text).groups()
            for old, new in zip(re.fullmatch(r"See (.*), then (.*)\.", text).groups(), parts):
                given.setdefault(old, set()).add(new)
            assert r.n_replaced == 2
    assert all(len(new) == 1 for new in given.values())  # one entity, one surrogate
    assert len(set().union(*given.values())) == len(ENTITIES) and not set().union(*given.values()) & set(ENTITIES)
    shape = lambda x: re.sub("[a-z]", "a", re.sub("[0-9]", "0", x))
    for entity in (ENTITIES[1], ENTITIES[3]):
        assert shape(*given[entity]) == shape(entity)
    assert next(iter(given["Frau Muster"])).startswith("Frau ")
    assert re.fullmatch(r"Г-жа [А-я]+", *given["Г-жа Иванова"])
    rest = {r.doc_id: r for r in found if r.doc_id >= 900}
    assert (rest[900].text, rest[901].text, rest[902].text) == (None, "", "nothing 12 to 3.5 see")
    assert rest[903].text.lower() == next(iter(given[ENTITIES[0]]))  # the same person in capitals


def test_colliding_surrogates_are_derived_again(spark, monkeypatch):
    """With one digit for each entity on the first turn, all still end up distinct."""
    real = surrogates.surrogate
    short = lambda kind, entity, digest: F.when(F.col("turn") == 0, F.lit("1")).otherwise(real(kind, entity, digest))
    monkeypatch.setattr(surrogates, "surrogate", short)
    found = surrogates.surrogates(spark.createDataFrame([(e,) for e in ENTITIES], "entity string"), "key").collect()
    assert sorted(r.entity for r in found) == sorted(ENTITIES)
    assert len({r.surrogate for r in found}) == len(ENTITIES)


def test_short_forms_do_not_run_out(spark):
    """More made-up addresses than there are letters, and names in scripts without a list of names."""
    entities = [f"{a}@{b}.example" for a in "abcdefghij" for b in ("one", "two", "three", "four")]
    entities += ["Mr Παπάς", "Mr Νίκος Παπάς", "Frau Սարյան", "Mr Ⲁⲃⲅ"]
    found = surrogates.surrogates(spark.createDataFrame([(e,) for e in entities], "entity string"), "key").collect()
    new = {r.entity: r.surrogate for r in found}
    assert sorted(new) == sorted(entities) and len(set(new.values())) == len(entities) and not set(new.values()) & set(entities)
    assert all(re.fullmatch(r"[a-z]+@example\.org", new[e]) for e in entities if "@" in e)
    assert re.fullmatch("Mr [Α-Ω][α-ω]+", new["Mr Παπάς"]) and re.fullmatch("Mr [Α-Ω][α-ω]+ [Α-Ω][α-ω]+", new["Mr Νίκος Παπάς"])
    assert re.fullmatch("Frau [Ա-Ֆ][ա-ֆ]+", new["Frau Սարյան"]) and re.fullmatch("Mr [Ⲁ-ⲅ]+", new["Mr Ⲁⲃⲅ"])


def test_one_entity_in_several_spellings(spark):
    """Made-up names and numbers: a family keeps its name, and a number its digits, however written."""
    people = ["Mr John Sample", "Mr. Sample", "Mrs Jane Sample", "Mr Jack Sample", "Herr John Muster"]
    numbers = ["+1 (614) 555-0101", "+16145550101", "(614) 555-0101", "614-555-0101", "+44 20 7946 0958", "0044 20 7946 0958"]
    table = spark.createDataFrame([(e,) for e in people + numbers], "entity string")
    new = {r.entity: r.surrogate for r in surrogates.surrogates(table, "key").collect()}
    names = [new[p].split(" ") for p in people]
    assert [n[0] for n in names] == ["Mr", "Mr.", "Mrs", "Mr", "Herr"]
    assert len({n[-1] for n in names[:4]}) == 1 and names[4][-1] != names[0][-1]
    assert names[0][1] == names[4][1] and len({names[i][1] for i in (0, 2, 3)}) == 3
    digits = [re.sub("[^0-9]", "", new[n]) for n in numbers]
    assert digits[0] == digits[1] == "1" + digits[2] == "1" + digits[3] and digits[5] == "00" + digits[4]
    assert len(set(digits)) == 4 and digits[4].startswith("44")


#: Made-up or published example numbers in common forms, and numbers that are none.
NUMBERS = ["3782 822463 10005", "378282246310005", "3056 930902 5904", "4000 1234 5678 9010", "555 123 4567", "020 7946 0958", "(020) 7946 0958",
           "07700 900123", "01 99 00 12 34", "0044 20 7946 0958", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
           "2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "fe80::1"]
CLEAN = ["378282246310006", "1 234 567", "10 000 000", "01.02.2003 10:30", "2019-05-12", "12:30:45", "std::vector", "3.1415926535", "1700000000000",
         "AB12 3456", "DE89 3704"]


def test_common_forms_of_numbers(spark):
    """Each number is replaced as a whole by one of the same form, beside a clean one that stays."""
    lines = [(i, f"Is {a} it, or {b}?") for i, (a, b) in enumerate(itertools.product(NUMBERS, CLEAN))]
    lines += [(-1 - i, f"Only {b}.") for i, b in enumerate(CLEAN)]
    shape = lambda x: re.sub("[0-9a-zA-Z]", "0", x)
    for r in surrogates.with_surrogates(spark.createDataFrame(lines, "doc_id long, text string"), "key").collect():
        if r.doc_id < 0:
            assert (r.text, r.n_replaced) == (f"Only {CLEAN[-1 - r.doc_id]}.", 0)
        else:
            old, clean = NUMBERS[r.doc_id // len(CLEAN)], CLEAN[r.doc_id % len(CLEAN)]
            new = re.fullmatch(r"Is (.*) it, or (.*)\?", r.text)
            assert new[1] != old and shape(new[1]) == shape(old) and new[2] == clean and r.n_replaced == 1, r


def _random_model(states: int) -> latent_lm.Model:
    random = np.random.default_rng(5)
    spread = lambda *shape: random.dirichlet(np.ones(shape[-1]), shape[:-1])
    return latent_lm.Model(spread(states), spread(states, states), spread(states, 60).T)


def test_forward_sums_over_all_paths():
    model, classes = _random_model(3), np.array([5, 9, 5, 2, 7], dtype=np.uint16)
    total = sum(np.prod([model.first[p[0]], *(model.follow[a, b] for a, b in zip(p, p[1:])), *(model.emit[c, k] for c, k in zip(classes, p))])
                for p in itertools.product(range(3), repeat=5))
    one, two = latent_lm.forward(model, np.append(classes, 4).astype(np.uint16), np.array([5, 0]), np.array([1, 5]))
    assert np.isclose(two, np.log(total)) and np.isclose(one, np.log(model.first @ model.emit[4]))


def test_expected_counts_add_up():
    model, classes = _random_model(3), np.arange(9, dtype=np.uint16)
    first, follow, emit = latent_lm.expected_counts(model, classes, np.array([0, 2, 7]), np.array([2, 5, 2]))
    assert np.isclose(first.sum(), 3) and np.isclose(follow.sum(), 6)
    assert np.allclose(emit[:9].sum(axis=1), 1) and np.isclose(emit[9:].sum(), 0)


def test_segments_go_on_where_the_text_was():
    """Two segments of one text tell almost what the whole text tells; only the beginning counts as a first state."""
    model, classes = _random_model(3), np.random.default_rng(2).integers(0, 60, 200).astype(np.uint32)
    whole = latent_lm.expected_counts(model, classes, np.array([0]), np.array([200]))
    parts = latent_lm.expected_counts(model, classes, np.array([0, 100]), np.array([100, 100]), np.array([True, False]))
    assert np.allclose(whole[0], parts[0], atol=0.01) and np.isclose(parts[1].sum(), 198)
    assert np.abs(whole[2] - parts[2]).sum() < 1


def test_classes_grow_with_the_vocabulary():
    """The classes' probabilities add up to one, whatever their number."""
    sizes = []
    for distinct in (10, 10**7, 10**9):
        own = latent_lm.class_count(distinct)
        head = [(i * 7919, 50) for i in range(100)]
        shared = {}
        for word, n in head:
            tokens, words = shared.get(word & (own - 1), (0, 0))
            shared[word & (own - 1)] = tokens + n, words + 1
        known = latent_lm.vocabulary(head, shared, 20, 5020, 101)
        sizes.append(own)
        assert abs((10.0 ** known.class_logs).sum() - 1) < 0.15
    assert sizes == sorted(set(sizes))


def test_model_beats_word_counts_on_held_out_texts(spark):
    """Texts of two made-up vocabularies: the model should notice which one a text uses."""
    random = np.random.default_rng(1)
    texts = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in random.integers(0, 50, 60))) for i in range(400)]
    found = latent_lm.latent_state_scores(spark.createDataFrame(texts, "doc_id long, text string"), states=4).toPandas()
    held = found[found.held_out]
    assert 10 < len(held) < 100
    assert held.score.sum() > held.base_score.sum() + 0.2 * held.n_tokens.sum()


def test_scores_of_odd_rows(documents, rows, nothing):
    found = latent_lm.latent_state_scores(documents).toPandas()
    assert len(found) == len(rows) and np.isfinite(found[["base_score", "score"]].to_numpy()).all()
    assert latent_lm.latent_state_scores(nothing).count() == 0


@pytest.mark.parametrize("operator", [lambda d: quality_rules.passing(d, "v1"), lambda d: surrogates.with_surrogates(d, "key")])
def test_nothing_gives_nothing(nothing, operator):
    assert operator(nothing).count() == 0
