"""Replace personal data in texts by keyed surrogates of the same kind and format.

Only DataFrame functions run here. Mentions are found by pattern and reduced to
what they name: a phone or card number to its digits, an address to lower case, a
person to given and family name. Each such identity gets one surrogate derived
from a secret key, which is written in the format of every mention: digits stay
digits and letters stay letters of their script and case, phone numbers keep their
country code, card numbers pass the check-digit test, and people keep their title
and get a name of the same gender and script. So all spellings of an entity agree,
in every document. The table of identities is checked for collisions, so different
entities stay different.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otzyv.plans.storage import materialize

# An address starts where its run of characters does, or right behind the match before it:
# trying every place of a very long run would take time that grows with its square.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
GAP = r"[ \u00a0.-]"
PHONE = "|".join(
    [
        # With country code: first those whose length is known, so that a number behind them stays.
        r"(?<![\w+])\+1(?:[ \u00a0.()-]{0,2}\d){10}(?!\d)",
        rf"(?<![\w+])\+33{GAP}?(?:\(0\){GAP}?)?[1-9](?:{GAP}?\d\d){{4}}(?!\d)",
        rf"(?<![\w+])(?=\+(?:[ \u00a0.()-]{{0,3}}\d){{7}})(?!\+\d{{16}})\+\d{{1,3}}{GAP}?(?:\(0\){GAP}?)?\(?\d{{1,4}}\)?(?:{GAP}?\d{{2,8}}){{2,3}}(?!\d)",
        # National: ten digits with or without brackets, and five pairs that start with zero.
        rf"(?<![\w(])(?:1{GAP})?\(\d{{3}}\){GAP}?\d{{3}}{GAP}\d{{4}}(?!\d)",
        r"(?<![\w+-])(?<!\d\.)(?:1[.-])?[2-9]\d\d(?<dash>[.-])[2-9]\d\d\k<dash>\d{4}(?![\w-])",
        r"(?<![\w+-])(?<!\d[ .])(?:1 )?[2-9]\d\d [2-9]\d\d \d{4}(?![\w-]| \d)",
        rf"(?<![\w+-])(?<!\d[ .])0[1-9](?<pair>{GAP})\d\d(?:\k<pair>\d\d){{3}}(?![\w-]| \d)",
    ]
)
CARD = r"(?<![\w.-])\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{4}(?![\w-])"
# Titles that tell the gender, in the languages of the corpora.
FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Mme|Madame|Sra\.|Señora|г-жа|госпожа"
MALE = r"Mr\.?|Herr|Monsieur|Sr\.|Señor|г-н|господин"
TITLE = rf"(?:{FEMALE}|{MALE})(?: (?:Dr|Prof)\.?(?= ))*"
# A capitalised word, with inner hyphens and apostrophes but without a possessive s.
WORD = r"\p{Lu}(?=[\p{L}\p{M}]|['’]\p{L}{2})[\p{L}\p{M}]*+(?:['’-][\p{L}\p{M}]{2,}+){0,3}"
INITIAL = r"\p{Lu}(?:\.[ -]?| )"
PARTICLE = "(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|zu|ter|bin|al)"
PERSON = rf"(?<!\p{{L}}){TITLE} (?:{INITIAL}|{WORD} |{PARTICLE} ){{0,3}}{WORD}"
# Where a name may stand, with or without a title; local parts of e-mail addresses are none.
PHRASE = rf"(?<![\p{{L}}\p{{M}}])(?:{INITIAL}|{WORD} ){{0,4}}{WORD}(?![\w.%+-]*+@)"
ENTITY = "|".join([EMAIL, ADDRESS, PHONE, CARD])
COUNTRY = r"^1(?=[ \u00a0.-])|^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Russian family names: the stem, then the ending that tells gender and case.
INFLECTED = r"^(\p{IsCyrillic}+(?:[оеё]в|[иы]н|[сц]к))(ого|ому|ой|ым|им|ом|ий|ая|ую|а|у|е)$"

# Given names by script and gender, one for each initial; family names are built from syllables.
GIVEN = {
    ("latin", "f"): "Anna Berta Clara Diana Emma Fiona Greta Helena Ida Julia Karla Laura Maria Nina Olivia Paula Quirina Rosa Sofia Tina Ursula Vera Wanda Xenia Yvonne Zoe",
    ("latin", "m"): "Adam Bruno Conrad David Emil Felix Georg Hugo Igor Jonas Karl Lucas Martin Nils Oscar Paul Quentin Robert Simon Thomas Ulrich Victor Walter Xaver Yves Zeno",
    ("cyrillic", "f"): "Анна Белла Вера Галина Дарья Елена Жанна Зоя Ирина Кира Лариса Мария Нина Ольга Полина Раиса София Татьяна Ульяна Фаина Христина Цветана Чеслава Шарлотта Элла Юлия Яна",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Ждан Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Тимур Устин Фёдор Харитон Цезарь Чеслав Шамиль Эдуард Юрий Яков",
}
SYLLABLES = {
    "latin": "ba be bo da do ga ka ko la lo ma mo na ra ro ta",
    "cyrillic": "ба бо ва го да до ка ко ла ло ма мо на ра ро та",
}
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
)


def _draw(digest: Column, at: Column | int, size: int) -> Column:
    """A number below ``size`` from the digest's hex digits at place ``at``, of 0 .. 29."""
    start = (F.lit(at) if isinstance(at, int) else at % 30) * 2 + 1
    return (F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int") % size).cast("int")


def _like(text: Column, digest: Column) -> Column:
    """``text`` with each digit and Latin letter replaced by another of its kind."""

    def one(char: Column, at: Column) -> Column:
        out = char
        for alphabet in ALPHABETS:
            drawn = F.substring(F.lit(alphabet), _draw(digest, at, len(alphabet)) + 1, F.lit(1))
            out = F.when(F.instr(F.lit(alphabet), char) > 0, drawn).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _pick(words: str, digest: Column, at: int) -> Column:
    options = words.split()
    return F.element_at(F.array(*map(F.lit, options)), _draw(digest, at, len(options)) + 1)


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of up to 16 digits of a card number, from the left."""

    def worth(digit: Column, at: Column) -> Column:
        value = digit.cast("int") * (F.lit(2) - at % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(digits, ""), worth), F.lit(0), lambda a, b: a + b)


def is_personal(entity: Column) -> Column:
    """False for numbers that only look like a card: their check digit is wrong."""
    digits = F.regexp_replace(entity, "[ -]", "")
    return F.when(entity.rlike(rf"^(?:{CARD})$"), _check_sum(digits) % 10 == 0).otherwise(F.lit(True))


def _card(card: Column, digest: Column) -> Column:
    """A card number in the same grouping whose last digit makes it valid."""
    drawn = _like(card, digest)
    total = _check_sum(F.substring(F.regexp_replace(drawn, "[ -]", ""), 1, 15))
    return F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), ((F.lit(10) - total % 10) % 10).cast("string"))


def _by_initial(script: str, gender: str, key: str, word: Column) -> Column:
    """A given name whose initial depends on the initial of ``word`` and the key only."""
    names = GIVEN[script, gender].split()
    initials = "".join(name[0] for name in names)
    dealt = sorted(names, key=lambda name: hashlib.sha256(f"{key}\x00{name[0]}".encode()).digest())
    first = F.upper(F.substring(word, 1, 1))
    place = F.when(F.instr(F.lit(initials), first) > 0, F.instr(F.lit(initials), first)).otherwise(F.ascii(first) % len(names) + 1)
    return F.element_at(F.array(*map(F.lit, dealt)), place)


def _syllables(script: str, digest: Column, places: tuple[int, ...]) -> Column:
    return F.concat(*(_pick(SYLLABLES[script], digest, i) for i in places))


def _more(pieces: str, digest: Column, attempt: Column) -> Column:
    """One more piece with every failed attempt, so that there are always enough surrogates."""
    fresh = F.sha2(digest, 256)
    return F.concat(*(F.when(attempt > i, _pick(pieces, fresh, 2 * i)).otherwise("") for i in range(15)))


def _is_cyrillic(word: Column) -> Column:
    return word.rlike(r"\p{IsCyrillic}")


def _given(word: Column, gender: Column, key: str, digest: Column, attempt: Column) -> Column:
    """A given name; a double one if the plain one is taken."""
    out = F.lit(None).cast("string")
    for script, sex in GIVEN:
        syllables = F.concat(_syllables(script, digest, (4, 7, 10, 13)), _more(SYLLABLES[script], digest, attempt - 1))
        second = F.when(attempt > 0, F.concat(F.lit("-"), F.initcap(syllables))).otherwise("")
        fits = (_is_cyrillic(word) == (script == "cyrillic")) & (gender == sex)
        out = F.when(fits, F.concat(_by_initial(script, sex, key, word), second)).otherwise(out)
    return out


def _family(stem: Column, digest: Column, attempt: Column) -> Column:
    """A family name in lower case that takes the same endings as ``stem``."""
    end = F.when(stem.rlike("[сц]к$"), "нск").when(stem.rlike("([оеё]в|[иы]н)$"), "нов").otherwise("нко")
    places = (4, 7, 10, 13, 16)
    cyrillic, latin = (F.concat(_syllables(s, digest, places), _more(SYLLABLES[s], digest, attempt)) for s in ("cyrillic", "latin"))
    return F.when(_is_cyrillic(stem), F.concat(cyrillic, end)).otherwise(F.concat(latin, F.lit("n")))


def _rest(text: Column, start: Column) -> Column:
    """``text`` without its beginning ``start``."""
    return F.substring(text, F.length(start) + 1, F.length(text))


def identity(entity: Column) -> Column:
    """What an address or number names, whatever its format: its kind and its letters or digits.

    Phone numbers count without country code and leading zero, so that national
    and international forms agree.
    """
    digits = F.regexp_replace(F.regexp_replace(entity, COUNTRY, ""), r"\D", "")
    return (
        F.when(entity.contains("@"), F.concat(F.lit("mail:"), F.lower(entity)))
        .when(entity.rlike(rf"^(?:{ADDRESS})$"), F.concat(F.lit("host:"), entity))
        .when(entity.rlike(rf"^(?:{CARD})$"), F.concat(F.lit("card:"), digits))
        .otherwise(F.concat(F.lit("call:"), F.regexp_replace(digits, "^0+", "")))
    )


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an identity under ``key``, of the same kind; other attempts give other surrogates."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), entity), 256)
    kind = F.substring_index(entity, ":", 1)
    value = _rest(entity, F.concat(kind, F.lit(":")))
    local, domain = F.substring_index(value, "@", 1), F.substring_index(F.substring_index(value, "@", -1), ".", 1)
    email = F.concat(_like(local, digest), _more("a b c d e f g h i j k l m n o p", digest, attempt), F.lit("@"), _like(domain, F.reverse(digest)), F.lit(".example.com"))
    address = F.concat_ws(".", *((_draw(digest, i, 254) + 1).cast("string") for i in (0, 3, 6, 9)))
    gender, name = F.substring_index(value, ":", 1), F.substring_index(value, ":", -1)
    drawn = (
        F.when(kind == "mail", email)
        .when(kind == "host", address)
        .when(kind == "call", _like(value, digest))
        .when(kind == "card", _card(value, digest))
        .when(kind == "family", _family(value, digest, attempt))
        .otherwise(F.concat_ws(":", gender, _given(name, gender, key, digest, attempt)))
    )
    return F.concat_ws(":", kind, drawn)


def written_like(entity: Column, drawn: Column) -> Column:
    """The surrogate ``drawn`` for the identity of ``entity``, in the format of ``entity``."""
    value = F.substring_index(drawn, ":", -1)
    country = F.regexp_extract(entity, COUNTRY, 0)
    between = F.split(_rest(entity, country), r"\d", -1)
    digits = F.lpad(value, F.size(between) - 1, F.lit("0"))
    number = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.substring(digits, i + 1, F.lit(1)))), "")

    def cased(char: Column, at: Column) -> Column:
        return F.when(F.substring(entity, at + 1, F.lit(1)).rlike("[A-Z]"), F.upper(char)).otherwise(char)

    local = F.substring_index(value, "@", 1)
    email = F.concat_ws("@", F.array_join(F.transform(F.split(local, ""), cased), ""), F.substring_index(value, "@", -1))
    return (
        F.when(drawn.startswith("mail:"), email)
        .when(drawn.startswith("host:"), value)
        .otherwise(F.concat(country, number))
    )


def _family_key(word: Column) -> Column:
    return F.concat(F.lit("family:"), F.regexp_replace(F.translate(F.lower(word), "’", "'"), INFLECTED, "$1"))


def _given_key(word: Column) -> Column:
    return F.concat(F.lit("given:"), F.translate(F.lower(word), "’", "'"))


def _names(person: Column) -> Column:
    """(mention, entity) of each name of a person with title: the last one is the family name."""
    title = F.regexp_extract(person, rf"^{TITLE}", 0)
    gender = F.when(title.rlike(rf"^(?:{FEMALE})(?: |$)"), "f:").otherwise("m:")
    words = F.regexp_extract_all(_rest(person, title), F.lit(WORD), F.lit(0))

    def one(word: Column, at: Column) -> Column:
        given = F.struct(_given_key(word).alias("mention"), F.regexp_replace(_given_key(word), F.lit(":"), F.concat(F.lit(":"), gender)).alias("entity"))
        family = F.struct(_family_key(word).alias("mention"), _family_key(word).alias("entity"))
        return F.when(at == F.size(words) - 1, family).otherwise(given)

    return F.transform(words, one)


def _weave(text: Column, pattern: str, inside: Column) -> Column:
    """``text`` with its matches of ``pattern`` replaced by the strings ``inside``."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.concat(inside, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def _rename(phrase: Column, names: Column, key: str) -> Column:
    """``phrase`` with the known names in it replaced, and initials before a known family name."""
    pattern = rf"{WORD}|\p{{Lu}}(?=[ .])"
    words = F.regexp_extract_all(phrase, F.lit(pattern), F.lit(0))

    def one(word: Column) -> Column:
        family = F.concat(F.initcap(names[_family_key(word)]), F.regexp_extract(F.lower(word), INFLECTED, 2))
        new = F.coalesce(family, names[_given_key(word)])
        named = names[_family_key(F.element_at(words, -1))].isNotNull()
        script = F.when(_is_cyrillic(word), _by_initial("cyrillic", "m", key, word)).otherwise(_by_initial("latin", "m", key, word))
        return (
            F.when((F.length(word) == 1) & named, F.substring(script, 1, 1))
            .when(new.isNull(), word)
            .when(word == F.upper(word), F.upper(new))
            .otherwise(new)
        )

    return _weave(phrase, pattern, F.transform(words, one))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for distinct identities ``entity``: no surrogate occurs twice or is itself an entity.

    Entities whose surrogate collides draw again until none is left. Addresses and
    names grow with every attempt, so even many entities of one short form come to an
    end; numbers keep their form, of which there are more than anyone uses. Given names
    are common to many people, so theirs may be real ones: entities have them in
    lower case, surrogates capitalised.
    """
    named = materialize(entities.select("entity", F.lit(0).alias("attempt")))
    rivals = Window.partitionBy("surrogate").orderBy("entity")
    while True:
        drawn = named.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt")))
        real = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(real, "surrogate", "left").withColumn("lost", F.col("real").isNotNull() | (F.row_number().over(rivals) > 1))
        judged = materialize(judged.select("entity", "attempt", "surrogate", "lost"))
        if judged.where("lost").isEmpty():
            return judged.select("entity", "surrogate")
        named = judged.select("entity", (F.col("attempt") + F.col("lost").cast("int")).alias("attempt"))


def replace_personal_data(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``text`` with surrogates, and ``n_replaced``.

    People are found by their title; their names are replaced wherever they stand
    in the same document, with or without it. Texts without entities, empty ones
    among them, stay as they are, and a null text stays null. Repeated rows are
    changed alike. An empty table gives no rows. Other columns are not read. Who
    has no ``key`` cannot link surrogates to entities; the same key gives the same
    surrogates in every run over the same documents.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    matches = F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    people = F.array_distinct(F.regexp_extract_all("text", F.lit(PERSON), F.lit(0)))
    numbers = F.transform(F.filter(matches, is_personal), lambda m: F.struct(m.alias("mention"), identity(m).alias("entity")))
    found = materialize(
        read.select("doc_id", F.explode(F.concat(numbers, F.flatten(F.transform(people, _names)))).alias("found"))
        .groupBy("doc_id", "found.mention")
        .agg(F.min("found.entity").alias("entity"))
    )
    known = assign_surrogates(materialize(found.select("entity").distinct()), key)
    is_name = F.col("entity").rlike("^(?:family|given):")
    new = F.when(is_name, F.substring_index("surrogate", ":", -1)).otherwise(written_like(F.col("mention"), F.col("surrogate")))
    by_document = (
        found.join(known, "entity")
        .select(F.col("doc_id").alias("_id"), "mention", new.alias("new"), is_name.alias("is_name"))
        .groupBy("_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("names"), F.max("is_name").alias("has_people"))
    )
    names = F.col("names")
    entities = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    numbered = read.join(by_document, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "names",
        "has_people",
        F.when(names.isNull(), F.col("text")).otherwise(_weave(F.col("text"), ENTITY, F.transform(entities, lambda e: F.coalesce(names[e], e)))).alias("text"),
        F.when(names.isNull(), 0).otherwise(F.size(F.filter(entities, lambda e: names[e].isNotNull()))).alias("n_numbers"),
    )
    phrases = F.when(F.col("has_people"), F.regexp_extract_all("text", F.lit(PHRASE), F.lit(0)))
    renamed = numbered.withColumn("phrases", phrases).withColumn("renamed", F.transform("phrases", lambda p: _rename(p, names, key)))
    changed = F.filter(F.zip_with("phrases", "renamed", lambda a, b: a != b), lambda differs: differs)
    return renamed.select(
        "doc_id",
        F.when(F.col("has_people"), _weave(F.col("text"), PHRASE, F.col("renamed"))).otherwise(F.col("text")).alias("text"),
        (F.col("n_numbers") + F.when(F.col("has_people"), F.size(changed)).otherwise(0)).cast("long").alias("n_replaced"),
    )
