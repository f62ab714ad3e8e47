"""Synthetic labelled findings to bootstrap the secret scanner until reviewed data is available.

All values are derived from hashes of row numbers and follow the published formats of credentials
and of benign lookalikes. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from salesops.llm.secret_scan import (
    BENIGN_WORDS,
    ISSUER_PREFIXES,
    SecretModel,
    build_dictionary,
    train_secret_model,
)

_SECRET_NAMES = (
    "access_token",
    "api_key",
    "apiKey",
    "auth_token",
    "aws_secret_access_key",
    "client_secret",
    "key",
    "password",
    "secret",
    "token",
)
_TOKEN_LENGTHS = ("16", "20", "24", "32", "32", "40", "40", "48", "64")
_ASSIGNMENTS = (' = "', " = '", " = ", '="', "=", ": ", '": "')
_PLACEHOLDERS = (
    "$API_TOKEN",
    "${DB_PASSWORD}",
    "%SECRET%",
    "********",
    "0000000000000000",
    "1234567890abcdef",
    "REPLACE_WITH_YOUR_KEY",
    "YOUR_API_KEY_HERE",
    "[SECRET]",
    "abcdefghijklmnop1234",
    "changeme",
    "getAccessToken()",
    "os.environ[",
    "password",
    "required",
    "settings.secret_key",
    "xxxxxxxxxxxxxxxxxxxx",
    "your-token-here",
    "{{token}}",
)
_NEUTRAL_PATHS = (
    "",
    "",
    "forum",
    "https://blog.example.org/2024/05/post",
    "src/client.py",
    "web",
)
_CONFIG_PATHS = (".env", "config/production.yml", "deploy/values.yaml")
_BENIGN_PATHS = ("docs/setup.md", "examples/demo.js", "tests/fixtures/users.json")


def train_baseline_model(docs: DataFrame) -> SecretModel:
    """Train a model on `generate_synthetic_findings`, using a dictionary built from `docs`."""
    dictionary = build_dictionary(docs)
    return train_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_rows: int = 6000
) -> DataFrame:
    """Generate `num_rows` findings for `train_secret_model`, with `dictionary` words as context."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")

    def choose_literal(salt: str, choices: Sequence[str]) -> Column:
        return get(split(lit("\t".join(choices)), "\t"), random_int(salt, len(choices)))

    def choose_column(salt: str, *choices: Column | str) -> Column:
        return get(array(*choices), random_int(salt, len(choices)))

    def concat(*parts: Column | str) -> Column:
        return F.concat(
            *(lit(part) if isinstance(part, str) else part for part in parts)
        )

    seed_df = spark.range(num_rows, numPartitions=4).withColumns(
        {
            "hex": sha2(col("id").cast("string"), 512),
            "size": choose_literal("size", _TOKEN_LENGTHS).cast("int"),
            **{
                f"word{n}": choose_literal(f"word{n}", [*dictionary, "filler"])
                for n in range(6)
            },
        }
    )
    seed_df = seed_df.withColumn(
        "base64", regexp_replace(F.base64(unhex("hex")), r"[\s=]", "")
    )
    seed_df = seed_df.withColumn("code", translate("base64", "+/", "Qz"))
    hexadecimal, base64, alnum, size = map(col, ("hex", "base64", "code", "size"))
    words = [col(f"word{n}") for n in range(6)]
    number = random_int("number", 10_000).cast("string")

    random_token = choose_column(
        "alphabet",
        *(
            left(text, size)
            for text in (hexadecimal, upper(hexadecimal), base64, alnum)
        ),
        regexp_replace(
            hexadecimal, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
    )
    prefix = choose_literal(
        "prefix", [p for p in ISSUER_PREFIXES if not p.startswith("-")]
    )
    aws_key_suffix = upper(choose_column("key", alnum, hexadecimal).substr(1, 16))
    pem_body = repeat(concat(base64, "\n"), size % 23)
    issuer_token = choose_column(
        "issuer",
        concat(prefix, left(alnum, size + 8)),
        concat(choose_literal("cloud", ("AKIA", "ASIA")), aws_key_suffix),
        concat(
            "eyJ",
            alnum.substr(1, 20),
            ".eyJ",
            alnum.substr(21, 30),
            ".",
            alnum.substr(44, 43),
        ),
        concat("-----BEGIN PRIVATE KEY-----\n", pem_body, "-----END PRIVATE KEY-----"),
    )
    password = choose_column(
        "password",
        left(alnum, size % 9 + 8),
        concat(
            initcap(words[2]),
            number,
            choose_literal("mark", "!#$*"),
            alnum.substr(1, 3),
        ),
    )
    placeholder = choose_column(
        "placeholder",
        *[choose_literal("stand-in", _PLACEHOLDERS)] * 2,
        concat(
            prefix,
            choose_literal(
                "filling", ("x" * 24, "X" * 16, "0" * 32, "your_token_here_1")
            ),
        ),
        concat(words[2], choose_literal("stop", ("", "."))),
    )
    identifier = choose_column(
        "name",
        concat(
            words[2],
            *map(initcap, words[3:5]),
            choose_literal("version", ("", "2", "V2")),
        ),
        *(concat_ws(separator, *words[2:5], number) for separator in "-_/"),
        left(translate(hexadecimal, "abcdef", "135790"), size % 8 + 16),
    )

    prose = concat(
        words[0],
        " ",
        words[1],
        choose_literal("gap", (" ", " ", ". ", ", ", "\n", "\n")),
    )
    assign_op = choose_literal("assignment", _ASSIGNMENTS)
    secret_name = choose_literal(
        "secret name", [*_SECRET_NAMES, *map(str.upper, _SECRET_NAMES)]
    )
    assign_context = concat(prose, secret_name, assign_op)
    phrase = choose_literal("phrase", ("Authorization: Bearer ", "my key is "))
    secret_context = choose_column("cue", *[assign_context] * 4, concat(prose, phrase))
    url_context = concat(prose, "postgres://", words[3], ":")
    benign_context = concat(
        prose,
        choose_literal("label", BENIGN_WORDS),
        choose_column("link", assign_op, lit(" ")),
    )
    production_path = choose_literal("live path", _NEUTRAL_PATHS + _CONFIG_PATHS)
    any_path = choose_literal("path", _NEUTRAL_PATHS + _CONFIG_PATHS + _BENIGN_PATHS)

    templates = [
        (issuer_token, choose_column("setting", prose, secret_context), any_path, True),
        (issuer_token, prose, any_path, True),
        (random_token, secret_context, any_path, True),
        (
            password,
            choose_column("setting", assign_context, url_context),
            production_path,
            True,
        ),
        (
            password,
            choose_column("setting", assign_context, url_context),
            choose_literal("fixture", _BENIGN_PATHS),
            False,
        ),
        (
            placeholder,
            choose_column("setting", assign_context, secret_context, url_context),
            any_path,
            False,
        ),
        (
            random_token,
            choose_column("setting", prose, benign_context),
            any_path,
            False,
        ),
        (identifier, choose_column("setting", prose, benign_context), any_path, False),
    ]
    fields = ("value", "before", "path", "is_secret")
    findings = [
        struct(*(lit(value).alias(name) for name, value in zip(fields, template)))
        for template in templates
    ]
    df = seed_df.select("id", "word5", inline(array(choose_column("kind", *findings))))
    trailing_text = when(
        ~col("is_secret") & (random_int("remark", 8) == 0), "# example"
    ).otherwise(words[5])
    return df.select(
        *fields,
        concat(choose_literal("closing", ('" ', " ", "\n")), trailing_text).alias(
            "after"
        ),
    )
