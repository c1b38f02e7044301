"""Personal data replaced by surrogates of the same kind and format.

E-mail addresses, phone and card numbers, IP addresses, access tokens and titled
names are found by pattern.  Surrogates belong to what a mention refers to, not to how
it is written: ``Mrs Clara Webb`` and ``Mrs Webb`` share a family name, a number is the
same with and without its country code, and an e-mail address in any case.  They are
derived from a secret key, so mentions agree across documents.  A surrogate that equals
another one, or a real entity, is drawn again.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import table_path, work_root

# Titles before a name and the gender they tell.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Г-жа".split()
MALE_TITLES = "Mr Sir Herr Monsieur Señor Sr Г-н".split()

# Given names by gender and script, and the syllables that make family names.
GIVEN_NAMES = {
    ("female", "latin"): "Anna Clara Elena Emma Ida Julia Laura Lena Lucia Maria Nora Paula".split(),
    ("male", "latin"): "Adam Anton David Emil Felix Hugo Jonas Leo Lucas Martin Oscar Paul".split(),
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Иван Максим Олег Павел Роман".split(),
}
SYLLABLES = {
    "latin": "bal ber dan del far gal hol kel lan mar mon nor pol ran sol tan".split(),
    "cyrillic": "бал бер дан дел гал кол лан мар мон нор пол ран рос сол тан вер".split(),
}

_TITLES = "|".join(FEMALE_TITLES + MALE_TITLES)
# Signs that end an address; what stands between them before an @ is its local part.
_STOPS = r"\s@<>()\[\],;:=\"'"
EMAIL = rf"(?<![^{_STOPS}])[^{_STOPS}]++@[\w-]++(?:\.[\w-]++)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\w)"
SECRET = r"[0-9a-fA-F]{32,}+(?!\w)"
CARD = r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"
PHONE = (r"(?:\+\d{1,3}[ -]?)?(?:\(\d{2,4}\)|\d{3})[ -]\d{3,4}[ -]\d{3,4}(?!\w)"
         r"|\+\d[\d -]{7,14}\d(?!\w)")
NAME = rf"(?:{_TITLES})\.? \p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)?"
# One pattern for all; the first alternative that fits at a place wins.  What an entity can
# begin with is looked at first, so most places in a text cost one step.
ENTITY = (rf"{EMAIL}|(?<!\w)(?:(?=[\d+(])(?:{ADDRESS}|{CARD}|{PHONE})"
          rf"|(?=[0-9a-fA-F]{{8}}){SECRET}|(?=\p{{Lu}}){NAME})")
# Draws per entity before a collision counts as an error.
MAX_DRAWS = 64


def entity_kind(entity: str = "entity") -> Column:
    """Which kind of entity a match is."""
    column = F.col(entity)
    return (F.when(column.contains("@"), "email")
            .when(column.rlike(f"^{ADDRESS}$"), "address")
            .when(column.rlike("^[0-9a-fA-F]{32,}$"), "secret")
            .when(column.rlike(r"^\d{4}[ -]?\d{4}[ -]?\d{4}"), "card")
            .when(column.rlike(r"\d{3}"), "phone").otherwise("name"))


def entities_of(text: str = "text") -> Column:
    """All entities of a text in order; texts with no sign of one are not searched."""
    sign = F.col(text).rlike(r"@\w|\d{2}")
    for title in FEMALE_TITLES + MALE_TITLES:
        sign |= F.contains(text, F.lit(title))
    none = F.array().cast("array<string>")
    return F.coalesce(F.when(sign, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))), none)


def _pick(options: list[str], at: int) -> Column:
    """One of the options by four hexadecimal digits of the digest."""
    number = F.conv(F.substring("digest", at, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _reshape(text: Column, letters: str) -> Column:
    """Replace digits by digits and letters by letters of the same case; keep all else."""
    stream = F.repeat("digest", F.ceil(F.length(text) / 64).cast("int"))
    digits = F.translate(stream, "abcdef", "274961")
    signs = F.translate(stream, "0123456789abcdef", letters)
    return F.concat_ws("", F.transform(F.split(text, ""), lambda sign, i: (
        F.when(sign.rlike("[0-9]"), F.substring(digits, i + 1, F.lit(1)))
        .when(sign.rlike(r"\p{Lu}"), F.upper(F.substring(signs, i + 1, F.lit(1))))
        .when(sign.rlike(r"\p{L}"), F.substring(signs, i + 1, F.lit(1)))
        .otherwise(sign))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def identified(entities: DataFrame) -> DataFrame:
    """Distinct entities with what they refer to.

    Adds ``kind`` and ``identity``: the family name in lower case, the last ten digits of a phone
    number, the digits of a card, an e-mail address in lower case, or the entity itself.  A name
    with a given name also has ``given`` and ``given_kind``, which tells the gender.
    """
    entity, kind = F.col("entity"), F.col("kind")
    names = F.split(F.regexp_replace(F.lower(entity), "'s$", ""), " ")
    female = F.regexp_replace(F.substring_index(entity, " ", 1), r"\.$", "").isin(FEMALE_TITLES)
    given = (kind == "name") & (F.size(names) > 2)
    return (entities.select("entity").distinct().withColumn("kind", entity_kind())
            .withColumn("identity", F.when(kind == "name", F.element_at(names, -1))
                        .when(kind == "phone", F.right(_digits(entity), F.lit(10)))
                        .when(kind == "card", _digits(entity))
                        .when(kind == "email", F.lower(entity)).otherwise(entity))
            .withColumn("given", F.when(given, F.element_at(names, 2)))
            .withColumn("given_kind", F.when(given, F.when(female, "female").otherwise("male"))))


def _surrogate(attempt: int) -> Column:
    """The surrogate for ``identity`` of ``kind`` that ``digest`` leads to.

    Names get a syllable more with each attempt, as far as the digest reaches, so there are
    always more of them than identities left.  Given names come from a list first.
    """
    identity, kind = F.col("identity"), F.col("kind")
    octets = [F.conv(F.substring("digest", 2 * i + 1, 2), 16, 10).cast("int") for i in range(4)]
    address = F.concat_ws(".", *((octet % 223 + 1).cast("string") for octet in octets))
    email = F.concat(_reshape(F.substring_index(identity, "@", 1), "acdeghiklmnoprst"), F.lit("@mail"),
                     F.substring("digest", 60, 5), F.lit(".example.org"))
    names = F.lit(None).cast("string")
    for (gender, script), listed in GIVEN_NAMES.items():
        written = identity.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic")
        family = F.concat(*(_pick(SYLLABLES[script], at) for at in range(5, min(21 + 4 * attempt, 64), 4)))
        ending = {"latin": "a", "cyrillic": "а"}[script] if gender == "female" else ""
        given = F.lower(_pick(listed, 1)) if not attempt else F.concat(
            *(_pick(SYLLABLES[script], at) for at in range(5, min(5 + 4 * (attempt + 1), 64), 4)), F.lit(ending))
        names = (F.when(written & (kind == gender), given).when(written & (kind == "name"), family)
                 .otherwise(names))
    return (F.when(kind == "email", email).when(kind == "address", address)
            .when(kind == "secret", _reshape(identity, "0123456789abcdef"))
            .when(kind.isin("card", "phone"), _reshape(identity, "ghijklmnopqrstuv")).otherwise(names))


def _written(entity: Column, surrogate: Column, given: Column) -> Column:
    """A surrogate in the form of a mention: title, given name, signs between digits, country code."""
    def digit(sign: Column, at: Column) -> Column:
        behind = F.length(_digits(F.substring(entity, at + 2, F.length(entity))))
        place = F.length(surrogate) - behind
        return F.when(sign.rlike("[0-9]") & (place > 0), F.substring(surrogate, place, F.lit(1))).otherwise(sign)

    name = F.concat(F.concat_ws(" ", F.substring_index(entity, " ", 1), F.initcap(given), F.initcap(surrogate)),
                    F.regexp_extract(entity, "('s)?$", 0))
    return (F.when(F.col("kind").isin("card", "phone"), F.concat_ws("", F.transform(F.split(entity, ""), digit)))
            .when(F.col("kind") == "name", name).otherwise(surrogate))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate per distinct ``entity``: ``entity``, ``kind``, ``surrogate``.

    Entities that refer to different things get different surrogates, and none is itself an
    identity of the table.  Identities whose draw collides, all but the smallest of each
    collision, draw again with the next attempt's digest until none is left.
    """
    work_root(entities.sparkSession)
    found = identified(entities).checkpoint()
    known = (found.select("kind", "identity")
             .union(found.where("given is not null").select("given_kind", "given")).distinct().checkpoint())
    settled, waiting = None, known
    for attempt in range(MAX_DRAWS):
        drawn = (waiting.withColumn("digest", F.sha2(F.concat_ws("\u0001", F.lit(key), F.lit(str(attempt)),
                                                                 "kind", "identity"), 256))
                 .withColumn("surrogate", _surrogate(attempt)).drop("digest"))
        taken = known.select("kind", F.col("identity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        winners = (drawn.join(taken, ["kind", "surrogate"], "left_anti")
                   .groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")))
        fresh = drawn.join(winners, ["kind", "surrogate", "identity"], "left_semi")
        settled = (fresh if settled is None else settled.unionByName(fresh)).checkpoint()
        waiting = waiting.join(settled, ["kind", "identity"], "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    else:
        raise ValueError(f"no distinct surrogates for some entities after {MAX_DRAWS} draws")
    given = settled.select(F.col("kind").alias("given_kind"), F.col("identity").alias("given"),
                           F.col("surrogate").alias("given_surrogate"))
    return (found.join(settled, ["kind", "identity"]).join(given, ["given_kind", "given"], "left")
            .select("entity", "kind", _written(F.col("entity"), F.col("surrogate"), F.col("given_surrogate"))
                    .alias("surrogate")))


def replace_entities(docs: DataFrame, key: str, counted: str | None = "n_replaced") -> DataFrame:
    """Replace personal data in ``text``; all other columns stay, whatever their names.

    Adds the number of replaced mentions in the column ``counted``, in place of one of that
    name; None adds nothing.  A null text stays null.  Texts without entities pass through
    without a shuffle.  The others are joined with their surrogates by their list of entities,
    which copies share.  ``n_chars``, where present, is set to the new length.
    """
    work_root(docs.sparkSession)
    marked = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"), docs["text"],
                         entities_of().alias("found"))
    lists = marked.where(F.size("found") > 0).select(F.col("found").alias("entities")).distinct().checkpoint()
    surrogates = assign_surrogates(lists.select(F.explode("entities").alias("entity")), key)
    replaced = (lists.select("entities", F.posexplode("entities").alias("place", "entity"))
                .join(surrogates, "entity").groupBy("entities")
                .agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("by"))
                .select("entities", F.col("by.surrogate").alias("by")))
    woven = F.concat_ws("", F.zip_with(F.split("text", ENTITY, -1), "by", lambda plain, by: F.concat(
        plain, F.coalesce(by, F.lit("")))))
    clean = marked.where(F.size("found") == 0).select("row", "text", F.lit(0).alias("replaced"))
    changed = (marked.where(F.size("found") > 0).join(replaced, F.col("found") == F.col("entities"))
               .select("row", woven.alias("text"), F.size("found").alias("replaced")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = (F.when(F.col("replaced") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
                          .cast(docs.schema["n_chars"].dataType))
    columns = {name: new.get(name, F.col("row").getField(name)) for name in docs.columns}
    if counted:
        columns[counted] = F.col("replaced")
    return clean.unionByName(changed).select(*(column.alias(name) for name, column in columns.items()))


def run_surrogate_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return replace_entities(docs, key="fareline-corpus")
