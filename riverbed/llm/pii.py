"""Replace personal data by surrogates of the same kind, gender, script and format.

The same person, address or number gets the same surrogate in every document, and different ones get
different surrogates. Surrogates follow from a secret key, so they can't be traced back without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import broadcast_if_small, saved

# What stands before a password or a name.
SECRET = r"""(?i:token|password|passwd|secret|api[_-]?key)["']? {0,2}[=:] {0,2}["']?"""
MAN = r"(?:Mr|Herr|Señor|Monsieur|Господин|Κύριος)\.? "
WOMAN = r"(?:Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа|Κυρία)\.? "
NAME = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
# What each kind of entity looks like, in the order in which they are tried; none starts within a word
# or number. Java's regular expressions.
PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]*+@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}",
    "ip": r"(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    # After a country code ten digits as 3-3-4, or else 7 to 12 digits in any groups.
    "phone": r"(?:\+\d{1,3}(?:[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|(?:[ ./-]?\(?\d\)?){7,12})(?!\d)"
             r"|(?:\(\d{3}\)|\d{3}[.-](?=\d{3}[.-]))[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\d{3} \d{3} \d{4}(?!\d))",
    "card": r"[3-6]\d{3}(?:[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "social": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "access": r"AKIA[A-Z\d]{16}(?![\p{L}\d])",
    "secret": SECRET + r"""[^\s"']{8,}""",
    "man": MAN + NAME,
    "woman": WOMAN + NAME,
}
ANY = r"(?<![\p{L}\p{N}_%+])(?:" + "|".join(PATTERNS.values()) + ")"
NUMBERS = ("phone", "card", "social")

# Syllables for names, and the endings of men's and women's names, by script.
SYLLABLES = {
    "latin": ("ba be da do fe ga jo ka la le ma mi na ne no pa ra re ri ro sa se si so ta te ti to va vi", "n r s l", "na ra la sa"),
    "cyrillic": ("ба бе да до ве га ко ла ле ма ми на не но па ра ре ри ро са се си со та те ти то ва ви", "н р с л", "на ра ла са"),
    "greek": ("βα βε δα δο γα κο λα λε μα μι να νε νο πα ρα ρε ρι ρο σα σε σι σο τα τε τι το φα φι", "νος ρης λας ς", "να ρα λα σα"),
}
# From this attempt on surrogates get longer, since those of an entity's own length are nearly used up.
SAME_LENGTH = 8


def kind_of(mention: Column) -> Column:
    """The kind of a matched text; null for a card number whose check digit is wrong."""
    kinds = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        kinds = F.when(mention.rlike(f"^(?:{pattern})$"), kind).otherwise(kinds)
    digits = F.regexp_replace(mention, r"\D", "")
    return F.when((kinds == "card") & (with_check_digit(digits) != digits), None).otherwise(kinds)


def context(kind: Column, mention: Column) -> Column:
    """The part of a match that stays: what stands before a password or a name."""
    return (F.when(kind == "secret", F.regexp_extract(mention, "^" + SECRET, 0))
            .when(kind == "man", F.regexp_extract(mention, "^" + MAN, 0))
            .when(kind == "woman", F.regexp_extract(mention, "^" + WOMAN, 0)).otherwise(""))


def canonical(kind: Column, mention: Column) -> Column:
    """What the spellings of one entity have in common: its digits, or its letters in one case."""
    return (F.when(kind.isin(*NUMBERS), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "iban", F.regexp_replace(mention, " ", ""))
            .when(kind.isin("access", "secret"), mention).otherwise(F.lower(mention)))


def number(digest: Column, place: Column | int, below: Column | int) -> Column:
    """A number below `below` (up to 4096) from a place in a text of hexadecimal digits."""
    start = F.pmod(F.lit(place) * 3 if isinstance(place, int) else place * 3, F.lit(120)) + 1
    return F.pmod(F.conv(F.substring(digest, start, F.lit(5)), 16, 10).cast("int"),
                  F.lit(below) if isinstance(below, int) else below)


def respelled(text: Column, digest: Column) -> Column:
    """Each digit, small and capital letter of a text replaced by another of its sort; all else stays."""
    def pick(letters: str, place: Column) -> Column:
        return F.substring(F.lit(letters), number(digest, place, len(letters)) + 1, F.lit(1))

    def other(char: Column, place: Column) -> Column:
        return (F.when(char.rlike(r"\d"), pick("0123456789", place))
                .when(char.rlike("[a-f]"), pick("abcdef", place))
                .when(char.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", place))
                .when(char.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", place)).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def with_check_digit(digits: Column) -> Column:
    """Card digits with the last one set so that the usual checksum holds."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    doubled = F.transform(F.split(F.reverse(body), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def invented_name(name: Column, woman: Column, digest: Column, attempt: Column) -> Column:
    """As many words as `name` has, in its script, each ending like a woman's or a man's name.

    Each attempt adds a syllable, so that there are always enough names.
    """
    def word(place: Column, script: str) -> Column:
        syllables, men, women = (F.array(*map(F.lit, part.split())) for part in SYLLABLES[script])
        def pick(items: Column, count: Column | int, at: Column | int) -> Column:
            return F.element_at(items, number(digest, place * 20 + at, count) + 1)
        many = len(SYLLABLES[script][0].split())
        start = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda at: pick(syllables, many, at)), "")
        return F.initcap(F.concat(start, F.when(woman, pick(women, F.size(women), 0)).otherwise(pick(men, F.size(men), 0))))

    def words(script: str) -> Column:
        return F.array_join(F.transform(F.split(name, " "), lambda _, place: word(place, script)), " ")

    return (F.when(name.rlike(r"\p{IsCyrillic}"), words("cyrillic"))
            .when(name.rlike(r"\p{IsGreek}"), words("greek")).otherwise(words("latin")))


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity in its canonical form.

    There are more surrogates than entities of any kind: e-mail addresses get a domain of their own,
    names and passwords grow with each attempt, and all others after `SAME_LENGTH` attempts.
    """
    seed = F.concat_ws("\u0001", F.lit(key), kind, entity, attempt.cast("string"))
    digest = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    octets = F.concat_ws(".", *[(number(digest, i, 254) + 1).cast("string") for i in range(4)])
    groups = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, 1 + 4 * i, 4) for i in range(6)])
    growth = F.when(kind == "secret", attempt).otherwise(F.greatest(attempt - SAME_LENGTH, F.lit(0)))
    more = F.substring(F.translate(digest, "abcdef", "012345"), F.lit(65), growth)
    changed = F.concat(respelled(entity, digest), more)
    return (F.when(kind == "email", F.concat(
                respelled(F.substring_index(entity, "@", 1), digest), F.lit("@"), F.substring(digest, 113, 12),
                F.lit(".example.com")))
            .when(kind == "ip", F.when(attempt < SAME_LENGTH, octets).otherwise(groups))
            # The country or area code and the card's network stay.
            .when(kind == "phone", F.concat(F.substring(entity, 1, 1), F.substring(changed, 2, 99)))
            .when(kind == "card", with_check_digit(F.concat(F.substring(entity, 1, 1), F.substring(changed, 2, 99))))
            .when(kind == "iban", F.concat(F.substring(entity, 1, 2), F.substring(changed, 3, 99)))
            .when(kind == "access", F.concat(F.lit("AKIA"), F.substring(changed, 5, 99)))
            .when(kind.isin("man", "woman"), invented_name(entity, kind == "woman", digest, attempt))
            .otherwise(changed))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) with a surrogate of its own for each entity.

    A surrogate that is taken, by an entity earlier in order or as a real entity, is drawn again. The
    choice grows with the attempts, so each entity gets one after a few.
    """
    done = None
    waiting = entities.select("kind", "entity", F.lit(0).alias("attempt"))
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    while done is None or not waiting.isEmpty():
        drawn = saved(waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key)))
        # Names are compared without case, like the entities.
        form = F.when(F.col("kind").isin("man", "woman"), F.lower("surrogate")).otherwise(F.col("surrogate"))
        compared = drawn.withColumn("form", form)
        taken = real if done is None else real.union(done.select("kind", form.alias("surrogate")))
        free = (compared.join(taken.withColumnRenamed("surrogate", "form").distinct(), ["kind", "form"], "left_anti")
                .groupBy("kind", "form").agg(F.min("entity").alias("entity")))
        # Written, so that the plans of later attempts don't hold those of all earlier ones.
        judged = saved(drawn.join(free.select("kind", "entity", F.lit(True).alias("given")), ["kind", "entity"], "left"))
        given = judged.where("given").select("kind", "entity", "surrogate")
        waiting = judged.where("given is null").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        done = given if done is None else done.union(given)
    return done


def formatted(kind: Column, mention: Column, found: Column) -> Column:
    """A surrogate in the format of a mention, with its separators; what is longer follows at the end."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        own = char.rlike(r"[\p{L}\d]")
        return F.struct(F.concat(done["text"], F.when(own, F.substring(found, done["next"], F.lit(1))).otherwise(char)).alias("text"),
                        (done["next"] + own.cast("int")).alias("next"))

    spaced = F.aggregate(F.split(mention, ""), start, put, lambda done: F.concat(
        done["text"], F.substring(found, done["next"], F.length(found))))
    return F.when(kind.isin(*NUMBERS, "iban"), spaced).otherwise(found)


def mentions(docs: DataFrame, text_col: str) -> DataFrame:
    """(_id, _text, place, before, mention, kind, entity) of every match; _text is a hash of the text."""
    found = (docs.where(F.col(text_col).rlike(ANY))
             .select("_id", "_text", F.posexplode(F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)))
                     .alias("place", "match")))
    return (found.withColumn("kind", kind_of(F.col("match")))
            .withColumn("before", context(F.col("kind"), F.col("match")))
            .withColumn("mention", F.substring(F.col("match"), F.length("before") + 1, F.length("match")))
            .withColumn("entity", canonical(F.col("kind"), F.col("mention"))).drop("match"))


def replace_pii(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in its text column, and `n_replaced`, the number of replacements.

    Found are e-mail and IP addresses, phone, card, social security and bank account numbers, access
    keys, passwords and tokens after their name, and names after a form of address. All columns stay
    (an earlier `n_replaced` is replaced); texts without such data, null and empty ones are unchanged.
    Repeated rows give equal results. Only documents with matches take part in the exchange of
    surrogates.
    """
    keyed = (docs.drop("n_replaced").withColumn("_id", F.col(id_col))
             .withColumn("_text", F.xxhash64(text_col)))
    found = saved(mentions(keyed, text_col))
    surrogates = distinct_surrogates(found.where("kind is not null").select("kind", "entity").distinct(), key)
    new = F.concat("before", F.coalesce(formatted(F.col("kind"), F.col("mention"), F.col("surrogate")), "mention"))
    each = (found.join(surrogates, ["kind", "entity"], "left")
            .groupBy(F.col("_id").alias("_doc"), F.col("_text").alias("_hash"))
            .agg(F.sort_array(F.collect_set(F.struct("place", new.alias("new"), F.col("kind").isNotNull().alias("is"))))
                 .alias("_new")))
    pieces = F.split(F.col(text_col), ANY, -1)
    stitched = F.array_join(F.zip_with(pieces, F.col("_new.new"), lambda piece, word: F.concat(
        piece, F.coalesce(word, F.lit("")))), "")
    joined = keyed.join(broadcast_if_small(saved(each), 200_000),
                        F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_hash")), "left")
    count = F.size(F.filter("_new", lambda one: one["is"]))
    return (joined.withColumn("n_replaced", F.when(F.col("_new").isNull(), 0).otherwise(count))
            .withColumn(text_col, F.when(F.col("_new").isNotNull(), stitched).otherwise(F.col(text_col)))
            .select(*[c for c in docs.columns if c != "n_replaced"], "n_replaced"))
