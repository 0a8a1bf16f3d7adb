"""Replaces personal data and secrets with keyed surrogates of the same type and form.

A surrogate is derived from a secret key and the entity with case and
punctuation put aside, so the same person, number or address gets the same
surrogate in every document and spelling. Letters become letters of the same
case and script, digits become digits, and punctuation stays; names keep their
title and get a given name of the same gender and script. Given and family names
are replaced each for itself, so a family keeps one name.

Formats are short, so two entities can meet in one surrogate, or a surrogate can
be an entity of the corpus. All distinct entities are checked together, and
those that collide are derived again until each has a surrogate of its own.
From the third turn on surrogates get longer with every turn, so that short forms
can't run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import write_once

_WORD = r"\p{L}\p{N}._%+-"
_TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Г-жа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н"],
}
#: Length -> countries whose account numbers (IBAN) have it.
_IBAN = {15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
         22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
         26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
         30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}


def _iban(length: int, countries: str) -> str:
    """Written in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = f" [A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries})\d\d(?:[A-Z0-9]{{{length - 4}}}|(?: [A-Z0-9]{{4}}){{{groups}}}{last})"


_HEX = "[0-9a-fA-F]{1,4}"
#: Card numbers of other lengths than 16 digits: other numbers look alike, so the check digit decides.
_CHECKED = r"3[47]\d{2}[ -]?\d{6}[ -]?\d{5}|3[0689]\d{2}[ -]?\d{6}[ -]?\d{4}|4\d{12}|6\d{18}"
#: Kind -> pattern (Java syntax), tried in this order at each place. Most begin with a look at
#: the first characters, which rules out nearly all places at little cost.
PATTERNS = {
    "email": rf"(?<![{_WORD}])[{_WORD}]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|ghp|xoxb)[-_][0-9A-Za-z_-]{20,})(?![\p{L}\p{N}])",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    # Whole, or shortened by "::" in the ranges that are given out.
    "ipv6": rf"(?={_HEX}:)(?<![\p{{L}}\p{{N}}:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?:[23][0-9a-fA-F]{{3}}|[fF][cCdD][0-9a-fA-F]{{2}}|[fF][eE][89abAB][0-9a-fA-F])"
            rf"(?::{_HEX}){{0,6}}::(?:(?:{_HEX}:){{0,5}}(?:\d{{1,3}}(?:\.\d{{1,3}}){{3}}|{_HEX}))?)(?![\p{{L}}\p{{N}}:])",
    "iban": r"(?=[A-Z]{2}\d\d[ A-Z0-9])(?<![\p{L}\p{N}])(?:" + "|".join(_iban(*x) for x in _IBAN.items()) + r")(?![\p{L}\p{N}])",
    "card": rf"(?=\d)(?<![\d+])(?:{_CHECKED}|6\d{{3}}(?:[ -]\d{{4}}){{3}}[ -]\d{{3}}|(?:\d{{4}}[ -]?){{3}}\d{{4}})(?!\d)",
    "social": r"(?=\d)(?<![\d+-])(?!000|666)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)",
    "phone": r"(?=[\d+(])(?:(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             # National numbers with their leading zero.
             r"|(?<![\d+])(?<!\d[.,:/-])(?:(?:\(0\d{1,4}\) ?|0\d{1,4}[ -])\d{3,4}[ -]?\d{3,4}|0\d(?:[ .-]\d\d){4}|00\d{1,3}(?:[ -]\d{2,4}){3,4})(?!\d))",
    "person": r"(?=\p{Lu})(?<!\p{L})(?:" + "|".join(t for titles in _TITLES.values() for t in titles) + r")\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names by gender and script, for surrogates.
_GIVEN = {
    ("f", "latin"): ["Alice", "Clara", "Edith", "Flora", "Helen", "Irene", "Laura", "Maria", "Nora", "Paula", "Rosa", "Vera"],
    ("m", "latin"): ["Albert", "Bruno", "Conrad", "Edgar", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Robert", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Софья"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Лев", "Олег", "Павел", "Юрий"],
}
_SYLLABLES = {"latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "se", "ti", "vo"],
              "cyrillic": ["ба", "ве", "ги", "до", "ка", "ле", "ми", "но", "ра", "се", "ти", "ву"]}

#: Letters for names in other scripts, and for longer surrogates: one for each hexadecimal digit.
_LETTERS = {"latin": "abdefgiklmnorstu", "cyrillic": "абвгдеиклмнорсту", "greek": "αβγδεικλμνοπρστω", "armenian": "աբգդեզիլկհնոպսրտ"}


#: Country code of a phone number, written with a plus or two zeros.
_COUNTRY = r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What marks the parts of a name: a given name with its gender, and a family name.
_PART = "^(?:given-[fm]|family) "


def _kind(entity: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return F.when(entity.rlike(_PART), F.regexp_extract(entity, "^[a-z]+", 0)).otherwise(found)


def _parts(entity: Column) -> Column:
    """A person's given and family name, marked as such; any other entity as it is."""
    words = F.split(entity, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    given = F.concat(F.when(title.isin(_TITLES["f"]), "given-f ").otherwise("given-m "), words[1])
    family = F.concat(F.lit("family "), F.element_at(words, -1))
    person = F.when(F.size(words) > 2, F.array(given, family)).otherwise(F.array(family))
    return F.when(_kind(entity) == "person", person).otherwise(F.array(entity))


def _core(kind: Column, entity: Column) -> Column:
    """What two spellings of one entity have in common. In network addresses, punctuation matters.

    A phone number is the same with two zeros for the plus, and in North America without its country code.
    """
    plain = F.regexp_replace(entity, r"[^\p{L}\p{N}@]", "")
    phone = F.regexp_replace(F.regexp_replace(plain, "^00", ""), r"^1(\d{10})$", "$1")
    return F.lower(F.when(kind.isin("ip", "ipv6"), entity).when(kind == "phone", phone).otherwise(plain))


def _is_entity(found: Column) -> Column:
    """False for a number that only looks like a card's."""
    return ~found.rlike(f"^(?:{_CHECKED})$") | F.call_function("luhn_check", F.regexp_replace(found, "[ -]", ""))


def _byte(digest: Column, at: Column) -> Column:
    """Number 0 to 255 from a hexadecimal digest, which goes round after 60 places."""
    return F.conv(F.substring(digest, (at % 60 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def _letter(char: Column, number: Column) -> Column:
    """A character of the same class: digit, or letter of the same case and script."""
    lower = F.lower(char)
    letter = F.when(lower.between("а", "я"), F.substring(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), number % 27 + 1, F.lit(1))) \
        .otherwise(F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), number % 26 + 1, F.lit(1)))
    return (F.when(char.rlike("[0-9]"), (number % 10).cast("string"))
            .when(char.rlike(r"\p{L}"), F.when(char == lower, letter).otherwise(F.upper(letter))).otherwise(char))


def _letters(name: Column, digits: Column) -> Column:
    """A small letter of the name's script for each hexadecimal digit; of the name itself where the script isn't listed."""
    own = F.lower(F.regexp_extract(name, r"\p{L}+$", 0))
    letters = F.array_join(F.transform(F.split(digits, ""), lambda x: F.substring(
        own, (F.conv(x, 16, 10).cast("int") % F.char_length(own) + 1), F.lit(1))), "")
    for script, alphabet in _LETTERS.items():
        letters = F.when(name.rlike(rf"\p{{Is{script.capitalize()}}}$"), F.translate(digits, "0123456789abcdef", alphabet)).otherwise(letters)
    return letters


def _shaped(entity: Column, digest: Column, hexadecimal: bool = False) -> Column:
    """The entity with each letter and digit replaced; the nth one depends on the digest's nth byte only."""
    def replaced(char: Column, i: Column) -> Column:
        place = F.char_length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        number = _byte(digest, place)
        if not hexadecimal:
            return _letter(char, number)
        nibble = F.lower(F.hex(number % 16))
        return F.when(char.rlike("[A-F]"), F.upper(nibble)).when(char.rlike("[0-9a-f]"), nibble).otherwise(_letter(char, number))
    return F.array_join(F.transform(F.split(entity, ""), replaced), "")


def surrogate(kind: Column, entity: Column, digest: Column) -> Column:
    """The replacement for an entity of the given kind."""
    at = F.regexp_extract(entity, "^(.*)@", 1)
    domain = F.when(entity == F.upper(entity), "@EXAMPLE.ORG").otherwise("@example.org")
    octets = F.concat_ws(".", (_byte(digest, F.lit(0)) % 223 + 1).cast("string"),
                         *[_byte(digest, F.lit(i)).cast("string") for i in (1, 2, 3)])
    country = F.regexp_extract(entity, rf"^(?:{_COUNTRY}|\(?0|[A-Z]{{2}}(?=\d))?", 0)
    mark = F.regexp_extract(entity, _PART, 0)
    # Names in scripts without syllables of their own.
    word = lambda first: F.initcap(_letters(entity, F.substring(digest, first, 8)))
    person = F.when(kind == "given", word(1)).otherwise(word(9))
    for script, syllables in _SYLLABLES.items():
        given = F.when(mark == "given-f ", _pick(_GIVEN["f", script], _byte(digest, F.lit(0)))).otherwise(_pick(_GIVEN["m", script], _byte(digest, F.lit(0))))
        family = F.initcap(F.concat(*[_pick(syllables, _byte(digest, F.lit(i))) for i in range(1, 6)]))
        name = F.when(kind == "given", given).otherwise(family)
        person = F.when(entity.rlike(r"\p{IsCyrillic}$" if script == "cyrillic" else r"\p{IsLatin}$"), name).otherwise(person)
    return (F.when(kind == "email", F.concat(_shaped(at, digest), domain)).when(kind == "ip", octets)
            .when(kind.isin("secret", "ipv6"), _shaped(entity, digest, hexadecimal=True)).when(kind.isin("given", "family"), F.concat(mark, person))
            .otherwise(F.concat(country, _shaped(F.substring(entity, F.char_length(country) + 1, F.char_length(entity)), digest))))


def _longer(kind: Column, new: Column, digest: Column, turn: Column) -> Column:
    """The surrogate with more letters or digits on later turns: there is always a free one."""
    more = F.substring(digest, F.lit(65), F.least(4 * (turn - 1), F.lit(64)))
    letters = F.translate(more, "0123456789abcdef", _LETTERS["latin"])
    at = F.regexp_extract(new, "^(.*)@", 1)
    email = F.concat(at, F.when(new == F.upper(new), F.upper(letters)).otherwise(letters), F.regexp_extract(new, "@.*$", 0))
    # An address can't get longer: once those of its form run short, it is one of the private IPv6 addresses.
    private = F.concat(F.lit("fd"), F.substring(digest, 1, 2), *[F.concat(F.lit(":"), F.substring(digest, i, 4)) for i in range(3, 31, 4)])
    return (F.when(turn < 2, new).when(kind == "email", email).when(kind.isin("given", "family"), F.concat(new, _letters(new, more)))
            .when(kind.isin("ip", "ipv6"), F.when(turn < 5, new).otherwise(private))
            .otherwise(F.concat(new, F.translate(more, "abcdef", "012345"))))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for each distinct ``entity``, without collisions."""
    parts = write_once(entities.distinct().select("entity", F.posexplode(_parts(F.col("entity"))).alias("at", "part")), "surrogates/parts")
    new = parts.join(_settled(parts.select(F.col("part").alias("entity")), key).withColumnRenamed("entity", "part"), "part")
    names = F.transform(F.sort_array(F.collect_list(F.struct("at", F.regexp_replace("surrogate", _PART, "").alias("new")))), lambda x: x["new"])
    title = F.when(F.max(F.col("part").rlike(_PART)), F.concat(F.regexp_extract("entity", r"^\S+ ", 0))).otherwise("")
    return new.groupBy("entity").agg(F.concat(title, F.array_join(names, " ")).alias("surrogate"))


def _settled(entities: DataFrame, key: str) -> DataFrame:
    """Surrogates of entities and parts of names, derived until each has its own."""
    left = write_once(entities.distinct().withColumn("kind", _kind(F.col("entity"))).withColumn("core", _core(F.col("kind"), F.col("entity")))
                      .withColumn("turn", F.lit(0)), "surrogates/entities")
    taken = left.select(F.col("core").alias("new")).distinct()
    done: DataFrame | None = None
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "core", "turn"), 512)
        new = surrogate(F.col("kind"), F.col("entity"), digest)
        tried = left.withColumn("surrogate", new).withColumn("surrogate", _longer(F.col("kind"), F.col("surrogate"), digest, F.col("turn")))
        tried = write_once(tried.withColumn("new", _core(F.col("kind"), F.col("surrogate"))), "surrogates/tried")
        # A surrogate goes to the first of those that meet in it, and to none if it is taken.
        owner = tried.groupBy("new").agg(F.min("core").alias("owner")).join(taken, "new", "left_anti")
        tried = write_once(tried.join(owner, "new", "left").withColumn("free", F.coalesce(F.col("owner") == F.col("core"), F.lit(False))),
                           "surrogates/checked")
        # All spellings of an entity go on together.
        again = tried.where("not free").select("core").distinct()
        settled = tried.join(again, "core", "left_anti")
        done = settled.select("entity", "surrogate") if done is None else done.unionByName(settled.select("entity", "surrogate"))
        if again.isEmpty():
            return done
        taken = taken.unionByName(settled.select("new").distinct())
        left = tried.join(again, "core", "left_semi").withColumn("turn", F.col("turn") + 1).select("entity", "kind", "core", "turn")


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with every detected entity in ``text`` replaced, and ``n_replaced`` added.

    Texts without an entity, null and empty texts included, stay as they are
    with ``n_replaced`` 0. Repeated rows are rewritten alike. A column named
    n_replaced is replaced. ``key`` must be kept secret: who has it can test
    whether a guessed entity belongs to a surrogate.
    """
    columns = [c for c in documents.columns if c != "n_replaced"]
    documents = documents.select(*columns)
    # The search costs far more than a copy, so its result is kept for all texts.
    searched = write_once(documents.select(
        F.struct(*columns).alias("document"), F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("entities")), "surrogates/searched")
    none = F.coalesce(F.size("entities") < 1, F.lit(True))
    clean = searched.where(none).select("document.*", F.lit(0).alias("n_replaced"))
    hit = searched.where(~none)
    places = hit.select("row", F.posexplode("entities").alias("at", "entity"))
    table = write_once(surrogates(places.where(_is_entity(F.col("entity"))).select("entity"), key), "surrogates/table")
    new = (places.join(table, "entity", "left").withColumn("put", F.coalesce("surrogate", "entity")).groupBy("row")
           .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "put"))), lambda x: x["put"]).alias("new"),
                F.count("surrogate").cast("int").alias("n_replaced")))
    between = F.split("document.text", _ANY)
    text = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = hit.join(new, "row").select(
        *[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in columns], "n_replaced")
    return clean.unionByName(changed)
