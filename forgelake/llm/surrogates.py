"""Surrogates for personal data, in DataFrame functions alone.

Entities are found by pattern: e-mail and network addresses, telephone, card,
account and social security numbers, access keys, and names after a form of
address, with all other mentions of these names in the same document.  Each gets
a replacement of the same kind, drawn from a keyed digest of its canonical form,
so the same entity has the same surrogate in every document.  Titles and single
initials stay.
Numbers keep their separators, names their gender and script, letters their
case.  A check over all entities moves on those whose surrogate another entity
has, or that is itself an entity of the corpus, until all are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import work_folder

FEMALE = r"Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Mademoiselle|Signora|Госпожа|госпожа|Κυρία|κυρία"
MALE = r"Mr|Herrn?|Señor|Sr|Monsieur|Signor|Господин|господин|Κύριος|κύριος"
# Titles that tell no gender; they may also follow a form of address.
ACADEMIC = r"Dr|Prof|Professor|Professorin|Doctor|Docteur|Doctora?|Dottore|Dottoressa|Доктор|Профессор"
_TITLE = rf"(?<!\p{{L}})(?:{FEMALE}|{MALE}|{ACADEMIC})(?!\p{{L}})\.?"
_INITIALS = r"(?:-?\p{Lu}\. ?)*+"
# A possessive 's and closing quotes aren't part of a name.  Repeats are possessive
# (++), as others take a stack frame for each letter.
_NAME = r"\p{Lu}(?:\p{L}|(?!['’][sS](?!\p{L}))['’-](?=\p{L}))++"
# A title at the end of a line belongs to the name that starts the next one.
_GAP = r"(?: |\r?\n)"

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "address6": r"(?<![\p{L}\d:])(?=[a-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\p{L}\d:])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<![\p{L}\d.,+-])0\d{1,4}[ /-]\d{5,8}(?!\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]){3}\d{4}(?!\d)|(?<![\p{L}\d])\d{13,19}(?![\p{L}\d])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "key": r"(?<![\p{L}\d])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[A-Z\d]{16}|(?:sk|pk|ghp|gho|xox[abp])[-_][A-Za-z\d_-]{16,})(?![\p{L}\d])",
    "name": rf"{_TITLE}(?:{_GAP}{_TITLE})*+{_GAP}{_INITIALS}{_NAME}(?: {_INITIALS}{_NAME}){{0,3}}",
}
_ANY = "|".join(PATTERNS.values())
# What a text must hold for any of the patterns to match; cheap to look for.
_HINT = rf"\d(?:\d|\.\d\.\d)|::|:[\da-fA-F]{{1,4}}:|[A-Za-z\d]{{16}}|[-_][A-Za-z\d_-]{{16}}|(?=[\p{{Lu}}гκ]){_TITLE}{_GAP}\p{{Lu}}"

# Verbs that are also names: before these words they open a question.
_QUESTION = r"(?-iu:(?:Will|May) (?:I|you|he|she|it|we|they|the|this|that|there)(?!\p{L}))"

# Sixteen syllables a script, one for each hexadecimal digit.
SYLLABLES = {
    "latin": "ba de ki lo mu na re si to va ha be di ko lu ma",
    "cyrillic": "ба де ки ло му на ре си то ва га бе ди ко лу ма",
    "greek": "βα δε κι λο μυ να ρε σι το βε γα βι δι κο λυ μα",
}
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "ва", ("cyrillic", "m"): "в", ("greek", "f"): "νη", ("greek", "m"): "ς"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _parts(match: Column) -> Column:
    """The entities of one match: (kind, canonical form, text).  Each word of a
    name is one of its own; titles, initials and white space are parts of no kind."""

    def part(kind: Column, canonical: Column, text: Column) -> Column:
        return F.struct(kind.alias("kind"), canonical.alias("canonical"), text.alias("text"))

    def word(text: Column) -> Column:
        script = F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic").when(text.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
        gender = F.when(match.rlike(rf"^(?:{FEMALE})\.?\s"), "f").otherwise("m")
        other = text.rlike(rf"^(?:\s+|{_TITLE}|(?:-?\p{{Lu}}\.)+)$")
        return F.when(other, part(F.lit(None).cast("string"), text, text)).otherwise(part(F.concat_ws("-", F.lit("name"), script, gender), F.lower(text), text))

    single = {
        "email": F.lower(match),
        "address6": F.lower(match),
        "address": match,
        "security": _digits(match),
        "phone": F.right(_digits(match), F.lit(10)),
        "card": _digits(match),
        "account": F.replace(match, F.lit(" ")),
        "key": F.lower(match),
    }
    found = F.transform(F.regexp_extract_all(match, F.lit(r"\s+|(?:-?\p{Lu}\.)+|\S+"), F.lit(0)), word)
    for kind, canonical in reversed(single.items()):
        found = F.when(match.rlike(f"^(?:{PATTERNS[kind]})$"), F.array(part(F.lit(kind), canonical, match))).otherwise(found)
    return found


def _surrogate(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """The canonical form of an entity's surrogate at the given attempt."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, canonical, attempt.cast("string")), 256)
    long = F.repeat(digest, 1 + F.length(canonical).cast("int") / 64)

    def octet(at: int) -> Column:
        return (F.conv(F.substring(digest, at, 4), 16, 10).cast("int") % 254 + 1).cast("string")

    # Letters of account numbers and key prefixes stay, as they tell the format.
    prefix = F.regexp_extract(canonical, r"^(akia|(?:sk|pk|ghp|gho|xox[abp])[-_]|[A-Z]{2})", 1)
    rest = F.length(canonical) - F.length(prefix)
    numbers = F.translate(long, "abcdef", "012345")
    named = []
    for (script, gender), ending in ENDINGS.items():
        syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
        # Later attempts draw longer names, so names never run out.
        spelled = F.transform(F.sequence(F.lit(1), F.least(attempt + 3, F.lit(64))), _syllable(syllables, digest))
        named.append((f"name-{script}-{gender}", F.concat(F.array_join(spelled, ""), F.lit(ending))))
    forms = [
        ("email", F.concat(F.translate(F.substring(digest, 1, 14), "0123456789", "ghijklmnop"), F.lit("@example.com"))),
        # Under the prefix that is set aside for examples.
        ("address6", F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, at, 4) for at in range(1, 25, 4)))),
        ("address", F.concat_ws(".", *(octet(at) for at in (1, 5, 9, 13)))),
        ("key", F.concat(prefix, F.substr(long, F.lit(1), rest))),
        ("account", F.concat(prefix, F.substr(numbers, F.lit(1), rest))),
        *named,
    ]
    return reduce(lambda other, form: F.when(kind == form[0], form[1]).otherwise(other), forms, F.substr(numbers, F.lit(1), F.length(canonical)))


def _syllable(syllables: Column, digest: Column):
    return lambda at: F.get(syllables, F.conv(F.substr(digest, at, F.lit(1)), 16, 10).cast("int"))


def _written(kind: Column, text: Column, surrogate: Column) -> Column:
    """A surrogate in the format of the text it replaces."""
    spare = F.length(_digits(text)) - F.length(surrogate)

    def placed(character: Column, at: Column) -> Column:
        place = F.length(_digits(F.substr(text, F.lit(1), at + 1))) - spare
        return F.when(character.between("0", "9") & (place > 0), F.substr(surrogate, place, F.lit(1))).otherwise(character)

    def spaced(character: Column, at: Column) -> Column:
        return F.when(character == " ", character).otherwise(F.substr(surrogate, F.length(F.replace(F.substr(text, F.lit(1), at + 1), F.lit(" "))), F.lit(1)))

    numbers = F.array_join(F.transform(F.split(text, ""), placed), "")
    cased = F.when(text == F.upper(text), F.upper(surrogate)).when(kind.startswith("name"), F.initcap(surrogate)).otherwise(surrogate)
    return (
        F.when(kind.isNull(), text)
        .when(kind.isin("phone", "card", "security"), numbers)
        .when(kind == "account", F.array_join(F.transform(F.split(text, ""), spaced), ""))
        .otherwise(cased)
    )


def settle_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, attempt): the attempts that make all surrogates distinct.

    ``entities`` holds each (kind, canonical) once.  Of entities that share a
    surrogate the first keeps it; a surrogate that is itself an entity is given up.
    """
    settled = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        named = settled.withColumn("surrogate", _surrogate(F.col("kind"), F.col("canonical"), F.col("attempt"), key))
        first = named.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical")).alias("first"), F.count("*").alias("n")).where("n > 1")
        clash = named.join(first, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
        moved = F.col("real").isNotNull() | F.coalesce(F.col("first.canonical") != F.col("canonical"), F.lit(False))
        settled = materialize(clash.select("kind", "canonical", (F.col("attempt") + moved.cast("int")).alias("attempt"), moved.alias("moved")))
        if settled.where("moved").isEmpty():
            return settled.drop("moved")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in column text replaced by surrogates.

    All columns and rows stay; NULL texts stay NULL and texts without personal
    data stay as they are.  Documents with a NULL doc_id are one in the eyes of the
    check that keeps surrogates distinct.  ``key`` is a secret: whoever has it can tell which
    surrogate an entity has, but nobody can turn a surrogate back.

    Only documents with personal data are joined with anything; a table in the shared
    folder holds them and what was found.  ``docs`` is read again for the others, so it
    must give the same rows each time.
    """
    text = F.col("text")
    hinted = F.contains(text, F.lit("@")) | text.rlike(_HINT)
    held = F.coalesce(hinted & text.rlike(_ANY), F.lit(False))
    folder = work_folder(docs.sparkSession, "personal-data")
    docs.where(held).withColumn("__matches", F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).write.parquet(folder)
    private = docs.sparkSession.read.parquet(folder)
    found = private.select("doc_id", F.explode("__matches").alias("match")).select("doc_id", F.inline(_parts(F.col("match")))).where("kind is not null")
    found = materialize(found.select("doc_id", "kind", "canonical").distinct())
    settled = settle_attempts(found.select("kind", "canonical").distinct(), key)
    # Nearly all surrogates are first attempts; only the others have to be looked up.
    later = found.join(settled.where("attempt > 0"), ["kind", "canonical"])
    later = later.groupBy(F.col("doc_id").alias("__doc")).agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\n", "kind", "canonical"), "attempt"))).alias("__attempts"))

    def replaced(part: Column) -> Column:
        attempt = F.coalesce(F.get(F.map_values(F.map_filter("__attempts", lambda k, _: k == F.concat_ws("\n", part["kind"], part["canonical"]))), F.lit(0)), F.lit(0))
        return _written(part["kind"], part["text"], _surrogate(part["kind"], part["canonical"], attempt, key))

    def woven(between: Column, written: Column) -> Column:
        return F.array_join(F.flatten(F.zip_with(between, written, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    def renamed(passage: Column) -> Column:
        """A passage with the document's own names replaced."""

        def mention(word: Column) -> Column:
            name = F.get(F.filter("__names", lambda name: name["canonical"] == F.lower(word)), F.lit(0))
            part = F.struct(name["kind"].alias("kind"), name["canonical"].alias("canonical"), word.alias("text"))
            return replaced(part)

        return woven(F.split(passage, F.col("__mention")), F.transform(F.regexp_extract_all(passage, F.col("__mention"), F.lit(0)), mention))

    # Each step is a column of its own, as the next one reads it at several places.
    rows = private.join(later, F.col("doc_id").eqNullSafe(F.col("__doc")), "left").withColumn("__parts", F.transform("__matches", _parts))
    names = F.filter(F.flatten("__parts"), lambda part: part["kind"].startswith("name"))
    rows = rows.withColumn("__names", F.array_distinct(F.transform(names, lambda part: F.struct(part["kind"].alias("kind"), part["canonical"].alias("canonical")))))
    # In descending order a longer name comes before one that it starts with.
    either = F.array_join(F.sort_array(F.array_distinct(F.col("__names.canonical")), asc=False), "|")
    rows = rows.withColumn("__mention", F.when(F.size("__names") > 0, F.concat(F.lit(rf"(?<!\p{{L}})(?=\p{{Lu}})(?!{_QUESTION})(?iu:"), either, F.lit(r")(?!\p{L})"))))
    between = F.split(text, _ANY)
    between = F.when(F.col("__mention").isNull(), between).otherwise(F.transform(between, renamed))
    written = F.transform("__parts", lambda parts: F.array_join(F.transform(parts, replaced), ""))
    changed = rows.withColumn("text", woven(between, written)).select(*docs.columns)
    return docs.where(~held).unionByName(changed)
