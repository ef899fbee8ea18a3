"""Replace personal data and secrets in texts by made-up values of the same kind.

Every distinct value gets one replacement for the whole corpus, derived from a secret key, so
mentions of one person, address or number still agree after the replacement.  Replacements keep
the format: digits stay digits, letters stay letters of their script and case, vowels stay
vowels.  Names keep their title and last letter, which carry the gender in many languages.
Replacements that two values share, or that occur as real values, are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Titles that announce a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")
_TITLE = rf"\b(?:{'|'.join(TITLES)})\.? "
#: What announces a secret: its name in any case, perhaps in quotes as in JSON, and = or :.
_NAMED = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?[ \t]{0,9}[=:][ \t]{0,9}"
_NAME = rf"(?=\p{{Lu}})(?<={_TITLE}|{_TITLE}\p{{Lu}}\p{{L}}{{1,20}} )\p{{Lu}}\p{{L}}{{1,40}}"
#: Country codes; none begins another.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Values start where a word does, so most positions of a text are passed over at once.  Quantifiers
#: are bounded or possessive: no stretch of text is read again and again.
PATTERN = r"(?<![\p{L}\p{N}])(?:" + "|".join([
    r"[A-Za-z0-9][\w.%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",                           # e-mail
    r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",                                                      # access key
    _NAMED + r"(?:\"(?:[^\"\\\r\n]|\\.){6,}+(?=\")|'[^'\r\n]{6,}+(?=')|[\"']?[^\s\"]{6,}+)",  # named secret
    r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",                                            # IPv4 address
    r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",                                            # payment card
    r"(?:\+\d{1,3}[ -]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",                  # telephone, 3-3-4
    r"(?:\+|00(?=[1-9]\d{0,2}[ /-]))[1-9](?:[ .()/-]{0,2}\d){8,14}(?!\d)",                   # with country code
    r"0[1-9](?:[ .-]\d\d){4}(?!\d)",                                                        # in pairs
    r"(?=\(?0[1-9](?:[ )/-]{0,3}\d){7})(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-]{1,3})\d{3,8}(?:[ -]\d{2,5}){0,2}(?!\d)",  # area code
    _NAME,                                                                                   # name after a title
]) + ")"
#: Characters are exchanged within these sets: digits, then vowels and consonants of the Latin, accented
#: Latin, Cyrillic and Greek alphabets.
_LATIN = ["aeiou", "bcdfghjklmnpqrstvwxyz"]
_OTHER = ["àáâãäåæèéêëìíîïòóôõöøùúûüœ", "çñčďğłńňřśşšťýžźż", "аеёиіїоуыэюяє", "бвгґджзйклмнпрстфхцчшщъь",
          "αάεέηήιίοόυύωώ", "βγδζθκλμνξπρστφχψ"]
_PLAIN = ["0123456789", *_LATIN, *map(str.upper, _LATIN), *_OTHER, *map(str.upper, _OTHER)]
#: In secrets, the letters of hexadecimal numbers stay such letters, and symbols are exchanged too.
_SECRET = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", *_OTHER, *map(str.upper, _OTHER),
           "!#$%&*+-=?@^_~"]


def may_hold_values(text: Column) -> Column:
    """A cheap test that every text with a value passes."""
    likely = text.rlike("[0-9@=:]") | text.contains("AKIA")
    for title in TITLES:
        likely = likely | text.contains(title)
    return likely


def pattern_for(text: Column) -> Column:
    """``PATTERN``, and every other mention of the names that the text holds after a title."""
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(_NAME), F.lit(0)))
    return F.when(F.size(names) > 0, F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(names, "|"),
                                              F.lit(r")(?![\p{L}\p{N}])"))).otherwise(F.lit(PATTERN))


def describe_values(values: DataFrame) -> DataFrame:
    """Split each ``value`` into kind, head (kept) and core (what identifies it)."""
    value = F.col("value")
    kind = (F.when(value.rlike(rf"^AKIA[A-Z0-9]{{16}}$|^{_NAMED}"), "secret")
            .when(value.contains("@"), "email")
            .when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address")
            .when(value.rlike(r"^\d{13,}$|^\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}$"), "card")
            .when(value.rlike(r"^[+(\d]"), "phone").otherwise("name"))
    head = (F.when(F.col("kind") == "secret", F.regexp_extract(value, rf"^(AKIA|{_NAMED}[\"']?)", 1))
            .when(F.col("kind") == "card", F.substring(value, 1, 1))
            .when(F.col("kind") == "phone", F.regexp_extract(value, rf"^(?:(?:\+|00){_COUNTRY}[ .-]?)?(?:\(0\)|\(?0)?", 0)).otherwise(""))
    body = F.substring(value, F.length("head") + 1, F.length(value))
    core = (F.when(F.col("kind") == "email", F.lower("body"))
            .when(F.col("kind").isin("card", "phone"), F.concat(F.when(F.col("kind") == "card", F.col("head")).otherwise(""),
                                                                F.regexp_replace("body", r"\D", "")))
            .otherwise(F.col("body")))
    return (values.withColumn("kind", kind).withColumn("head", head).withColumn("body", body)
            .withColumn("core", core))


def _shift(text: Column, digest: Column, sets: list[str]) -> Column:
    """Move each character within its set by a byte of the digest; a letter of another script among
    the 16 of its row in Unicode."""
    def near(c: Column, by: Column) -> Column:
        code = F.ascii(c)
        other = F.decode(F.unhex(F.lpad(F.hex(code - code % 16 + (code + by) % 16), 4, "0")), "UTF-16BE")
        return F.when(other.rlike(r"^\p{L}\z"), other).otherwise(c)

    def move(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        moved = F.when(F.lit(False), c)
        for s in sets:
            at = F.instr(F.lit(s), c)
            moved = moved.when(at > 0, F.substring(F.lit(s), (at + by) % len(s) + 1, F.lit(1)))
        # Row numbers of four digits reach all letters but rare historic ones.
        return moved.when(c.rlike(r"^[\p{L}&&[\x{80}-\x{FFFF}]]\z"), near(c, by)).otherwise(c)

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid, given the digits before it."""
    def add(total: Column, c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    one = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    summed = F.aggregate(F.transform(one, lambda c, i: F.struct(c.alias("c"), i.alias("i"))), F.lit(0),
                         lambda total, x: add(total, x.c, x.i))
    return ((10 - summed % 10) % 10).cast("string")


def draw_surrogates(cores: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to (kind, core, attempt), by a digest of these and the key."""
    digest, core, kind = F.col("digest"), F.col("core"), F.col("kind")
    # Short values run out of replacements, and some hold nothing to exchange; later attempts are longer.
    longer = F.repeat(F.lit("e"), F.greatest(F.col("attempt") - 3, F.lit(0)).cast("int"))
    octet = lambda i: F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int")
    account = F.substring(_shift(core, digest, _PLAIN), 2, 99)
    card = F.concat(F.substring(core, 1, 1), F.substring(account, F.lit(1), F.length(core) - 2))
    local, domain = F.substring_index(core, "@", 1), F.substring_index(core, "@", -1)
    surrogate = (
        F.when(kind == "email", F.concat(_shift(F.concat(longer, local), digest, _PLAIN), F.lit("@"),
                                         _shift(F.substring_index(domain, ".", 1), F.reverse(digest), _PLAIN), F.lit(".example.com")))
        .when(kind == "secret", _shift(F.concat(longer, core), digest, _SECRET))
        .when(kind == "address", F.concat_ws(".", (octet(0) % 223 + 1).cast("string"), *[octet(i).cast("string") for i in (1, 2, 3)]))
        .when(kind == "card", F.concat(card, _check_digit(card)))
        .when(kind == "phone", _shift(core, digest, _PLAIN))
        .otherwise(F.concat(_shift(F.concat(F.substring(core, F.lit(1), F.length(core) - 1), longer), digest, _PLAIN),
                            F.substring(core, -1, 1))))
    return cores.withColumn("digest", F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "core", "attempt"), 256)) \
        .withColumn("surrogate", surrogate).drop("digest")


def assign_surrogates(cores: DataFrame, key: str) -> DataFrame:
    """(kind, core, surrogate): no two values of a kind share a surrogate, and none is a real value.

    The first value with a surrogate keeps it; others try again.  Few do, so each round is small.
    """
    real = cores.select("kind", F.col("core").alias("surrogate"))
    drawn = stored(draw_surrogates(cores.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        shared = (drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "core")).alias("first"), F.count("*").alias("n"))
                  .join(real.withColumn("real", F.lit(True)), ["kind", "surrogate"], "left")
                  .where("n > 1 or real").select("kind", "surrogate", F.when(F.col("real").isNull(), F.col("first.core")).alias("keeps")))
        shared = stored(shared, "shared-surrogates")
        if shared.isEmpty():
            return drawn.select("kind", "core", "surrogate")
        marked = drawn.join(shared.withColumn("again", F.lit(True)), ["kind", "surrogate"], "left")
        again = F.coalesce(F.col("again") & ~F.col("core").eqNullSafe(F.col("keeps")), F.lit(False))
        drawn = stored(draw_surrogates(marked.withColumn("attempt", F.col("attempt") + again.cast("int"))
                                       .select("kind", "core", "attempt"), key), "surrogates")


def _pour(body: Column, digits: Column) -> Column:
    """Put digits, in order, in the place of those in ``body``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.filter(F.split(body, ""), lambda c: c != ""), start, lambda done, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(done.text, F.substring(digits, done.next, F.lit(1))).alias("text"),
                                   (done.next + 1).alias("next")))
        .otherwise(F.struct(F.concat(done.text, c).alias("text"), done.next.alias("next"))))["text"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected value in ``text`` replaced; other columns stay as they are.

    Detected are e-mail and IPv4 addresses, telephone and payment card numbers, access keys,
    named secrets, and names that follow a title somewhere in the document.  The same ``key``
    gives the same replacements for the same corpus.

    Null and empty texts and texts without such values are returned unchanged.  Repeated rows
    stay repeated.  Columns may have any name; only doc_id and text are read.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row_"))
    text = F.col("row_.text")
    found = F.coalesce(may_hold_values(text) & text.rlike(PATTERN), F.lit(False))
    hit = (whole.where(found).select("row_", F.xxhash64("row_.doc_id").alias("id_"), F.xxhash64("row_.text").alias("hash_"),
                                     F.length(text).alias("length_")))
    keys = ["id_", "hash_", "length_"]
    # Each mention, without the texts around it.
    mentions = stored(hit.select(*keys, F.posexplode(F.regexp_extract_all(text, pattern_for(text), F.lit(0))).alias("at", "value"))
                      .distinct(), "mentions")
    values = stored(describe_values(mentions.select("value").distinct()), "values")
    surrogates = assign_surrogates(values.select("kind", "core").distinct(), key)
    replacement = (F.when(F.col("kind") == "card", _pour(F.concat("head", "body"), F.col("surrogate")))
                   .when(F.col("kind") == "phone", F.concat("head", _pour(F.col("body"), F.col("surrogate"))))
                   .otherwise(F.concat("head", "surrogate")))
    known = values.join(surrogates, ["kind", "core"]).select("value", replacement.alias("replacement"))
    replaced = (mentions.join(known, "value").groupBy(*keys)
                .agg(F.sort_array(F.collect_list(F.struct("at", "replacement"))).alias("new_")))
    between = F.split(text, pattern_for(text), -1)
    rebuilt = F.array_join(F.zip_with(between, F.concat(F.transform("new_", lambda x: x.replacement), F.array(F.lit(""))),
                                      lambda a, b: F.concat(a, b)), "")
    changed = hit.join(replaced, keys).select(F.col("row_").withField("text", rebuilt).alias("row_"))
    return whole.where(~found).unionByName(changed).select("row_.*")
