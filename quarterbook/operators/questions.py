"""Batch answering of natural-language questions about the fact table, without a language model.

Each question is parsed into an intent (an "ask"): a question kind plus its parameters. The SQL returned for a question
is its kind's statement with a single row in the ``ask`` CTE, validated by the SQL guard. The job itself runs each
statement once for all accepted intents, so its cost does not depend on how often a question is repeated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    format_number,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
    year,
)

from quarterbook.domain import METRICS
from quarterbook.functions import formats
from quarterbook.operators.frames import (
    salted_join,
    add_global_row_number,
    with_computed_once,
)
from quarterbook.operators.guard import NO_ROWS_MESSAGE
from quarterbook.operators.question_kinds import (
    MEASURE_COLUMNS,
    NUMBER_WORDS,
    PLACEHOLDERS,
    QUESTION_KINDS,
    QuestionKind,
)
from quarterbook.operators.sql_log import with_validation_result
from quarterbook.sources.scratch import materialize, spill
from quarterbook.sources.tables import union_by_name
from quarterbook.sources.warehouse import FACT_TABLE

OTHER_KIND = "other"

_PARAMETER_COLUMNS = ("measure", "macro", "company_id", "other_id", "year", "places")
_RESULT_COLUMNS = ("item", "period", "value")
_MAX_LIMIT = 2**31 - 1
_SQL_TEMPLATE = (
    "WITH ask AS ({ask}),\n"
    "figures AS (SELECT * FROM (SELECT *, revenue AS sales FROM {facts} WHERE quarter_start IS NOT NULL)\n"
    "            UNPIVOT (value FOR measure IN ({measures})))\n"
    "{select}"
)


@dataclass(frozen=True)
class Answers:
    """Distinct parsed questions, their distinct intents (``asks``) with validated SQL, and each intent's result rows."""

    questions: DataFrame
    asks: DataFrame
    rows: DataFrame
    kinds: Sequence[QuestionKind]

    def results(self) -> DataFrame:
        """Return the result rows (``item``, ``period``, ``value``) of every answered ``question``."""
        question_keys = self.questions.select("question", "ask_key").filter(
            isnotnull("ask_key")
        )
        return salted_join(
            self.rows, question_keys, "ask_key", spread_by="item"
        ).select("question", *_RESULT_COLUMNS)

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return the kind, SQL, validation result, row count and one-sentence answer for each distinct request.

        The status is ``answered``, ``rejected`` (by the SQL guard) or ``not_understood``. The last means that the
        kind is ``other``, or that the question names a company missing from the fact table.
        """
        summaries = self.asks.join(_summarize_results(self.rows), "ask_key", "left")
        answer_text = coalesce(
            *[
                when(col("kind") == kind.name, _format_answer(kind))
                for kind in self.kinds
            ]
        )
        by_intent = summaries.select(
            *["ask_key", "sql_text", "ok", "reason"],
            when(col("ok"), coalesce("size", lit(0))).alias("row_count"),
            when(isnotnull("size"), answer_text)
            .when(col("ok"), NO_ROWS_MESSAGE)
            .alias("answer"),
        )
        matched = self.questions.filter(isnotnull("ask_key")).join(by_intent, "ask_key")
        by_question = union_by_name(matched, self.questions.filter(isnull("ask_key")))
        status = (
            when(isnull("ok"), "not_understood")
            .when(col("ok"), "answered")
            .otherwise("rejected")
        )
        distinct_requests = requests.select("query_id", "question").distinct()
        return salted_join(
            distinct_requests, by_question, "question", spread_by="query_id", how="left"
        ).select(
            *[
                "query_id",
                "question",
                coalesce("kind", lit(OTHER_KIND)).alias("kind"),
                status.alias("status"),
            ],
            *["sql_text", "reason", "row_count", "answer"],
        )


def answer(
    requests: DataFrame, mart: DataFrame, kinds: Sequence[QuestionKind] = QUESTION_KINDS
) -> Answers:
    """Parse each distinct ``question``, then validate and run its SQL. Override ``kinds`` for another language."""
    questions = spill(
        _with_intent_keys(
            _resolve_companies(_parse_questions(requests, kinds), mart), kinds
        )
    )
    distinct_intents = (
        questions.drop("question").filter(isnotnull("ask_key")).distinct()
    )
    intent_sql = coalesce(
        *[when(col("kind") == kind.name, _build_intent_sql(kind)) for kind in kinds]
    )
    intents = spill(
        with_validation_result(
            distinct_intents.withColumn("sql_text", intent_sql)
        ).drop("unfenced", "uncommented")
    )
    return Answers(
        questions,
        intents,
        spill(
            union_by_name(*[_rows(kind, intents.filter("ok"), mart) for kind in kinds])
        ),
        kinds,
    )


def _parse_questions(requests: DataFrame, kinds: Sequence[QuestionKind]) -> DataFrame:
    """Return the distinct questions that match a phrasing, with their ``kind`` and parameters."""
    matches = [
        _match_phrasing(kind, phrasing) for kind in kinds for phrasing in kind.phrasings
    ]
    return (
        requests.select("question")
        .distinct()
        .transform(
            with_computed_once, words=trim(regexp_replace("question", r"\s+", " "))
        )
        .transform(with_computed_once, reading=coalesce(*matches))
        .filter(isnotnull("reading"))
        .select("question", "reading.*")
    )


def _match_phrasing(kind: QuestionKind, phrasing: str) -> Column:
    """Return a struct of the kind and parameters if ``words`` fully matches the phrasing, ignoring case, else null."""
    groups = {
        name: f"({regex.replace('_', '[ _-]')})"
        for name, (_, regex) in PLACEHOLDERS.items()
    }
    pattern = f"(?i)^(?:{phrasing.format(**groups)}) ?[?.!]*$"
    param_names = [
        PLACEHOLDERS[name][0] for _, name, _, _ in Formatter().parse(phrasing) if name
    ]
    params = dict.fromkeys(_PARAMETER_COLUMNS, lit(None).cast("string"))
    params |= {
        param: regexp_extract("words", pattern, group)
        for group, param in enumerate(param_names, 1)
    }
    for name in ("measure", "macro"):
        params[name] = translate(lower(params[name]), " -", "__")
    params["year"] = params["year"].cast("int")
    spelled_number = nullif(
        array_position(lit(list(NUMBER_WORDS)), lower(params["places"])), lit(0)
    )
    limit = coalesce(
        spelled_number.cast("int"), params["places"].try_cast("int"), lit(_MAX_LIMIT)
    )
    params["places"] = when(params["places"] != "", limit).otherwise(1)
    return when(
        col("words").rlike(pattern),
        struct(
            lit(kind.name).alias("kind"),
            *[value.alias(name) for name, value in params.items()],
        ),
    )


def _resolve_companies(questions: DataFrame, mart: DataFrame) -> DataFrame:
    """Resolve each company reference to its id, matching on the id first and then on an unambiguous ticker."""
    companies = mart.select("company_id", "ticker").distinct()
    aliases = companies.select(
        "company_id", explode(array("company_id", "ticker")).alias("name")
    ).dropna()
    id_match = F.max(when(col("name") == col("company_id"), col("name")))
    resolved_id = coalesce(id_match, when(count("*") == 1, F.max("company_id")))
    id_lookup = spill(aliases.groupBy("name").agg(resolved_id))
    questions = materialize(questions)
    for id_col in ("company_id", "other_id"):
        joined = salted_join(
            questions,
            id_lookup.toDF(id_col, "meant"),
            id_col,
            spread_by="question",
            how="left",
        )
        questions = joined.drop(id_col).withColumnRenamed("meant", id_col)
    return questions


def _with_intent_keys(questions: DataFrame, kinds: Sequence[QuestionKind]) -> DataFrame:
    """Add ``ask_key``, shared by questions with the same intent. It is null if a company parameter is unresolved."""
    return questions.withColumn(
        "ask_key",
        coalesce(*[when(col("kind") == k.name, _build_intent_key(k)) for k in kinds]),
    )


def _build_intent_key(kind: QuestionKind) -> Column:
    return concat(
        lit(kind.name),
        *[concat(lit("|"), col(name).cast("string")) for name in kind.details],
    )


def _render_sql(kind: QuestionKind, intent_query: str, fact_table: str) -> str:
    select = " ".join(kind.select.split())
    return _SQL_TEMPLATE.format(
        ask=intent_query,
        facts=fact_table,
        measures=", ".join(MEASURE_COLUMNS),
        select=select,
    )


def _build_intent_sql(kind: QuestionKind) -> Column:
    """Build the kind's SQL statement for a single intent, with its parameters inlined as literals."""
    prefix, _, suffix = _render_sql(kind, "{ask}", FACT_TABLE).partition("{ask}")
    fields = [
        f"%s AS {name}" if name in ("year", "places") else f"'%s' AS {name}"
        for name in kind.details
    ]
    escaped = [
        regexp_replace(col(name).cast("string"), r"['\\]", r"\\$0")
        for name in kind.details
    ]
    statement = concat(
        lit(prefix), format_string(f"SELECT {', '.join(fields)}", *escaped), lit(suffix)
    )
    if "places" in kind.details:
        return concat(
            statement,
            format_string(" ORDER BY round(value, 12) DESC, item LIMIT %d", "places"),
        )
    return statement


def _rows(kind: QuestionKind, intents: DataFrame, mart: DataFrame) -> DataFrame:
    kind_intents = intents.filter(col("kind") == kind.name).select(*kind.details)
    query_params = kind_intents
    if "company_id" not in kind.details:
        # Safe to broadcast: the combinations of measure, macro series and four-digit year are bounded.
        query_params = broadcast(kind_intents.drop("places").distinct())
    result = mart.sparkSession.sql(
        _render_sql(kind, "SELECT * FROM {asks}", "{mart}"),
        asks=query_params,
        mart=mart,
    )
    if "places" in kind.details:
        result = _select_top_n(result, kind_intents)
    return result.select(_build_intent_key(kind).alias("ask_key"), *_RESULT_COLUMNS)


def _select_top_n(candidates: DataFrame, intents: DataFrame) -> DataFrame:
    """Return the top ``places`` rows of each ranking. Uses global row numbers, not a window, to scale to any limit."""
    group_cols = intents.drop("places").columns
    numbered = add_global_row_number(
        materialize(candidates), [*group_cols, F.round("value", 12).desc(), "item"]
    )
    bounds = numbered.groupBy(*group_cols).agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )
    row_numbers = expr("sequence(first_row, least(last_row, first_row + places - 1))")
    top_rows = (
        intents.filter("places > 0")
        .join(broadcast(bounds), group_cols)
        .withColumn("row_no", explode(row_numbers))
    )
    return numbered.join(top_rows.select("places", "row_no").hint("merge"), "row_no")


def _summarize_results(rows: DataFrame) -> DataFrame:
    sort_key = struct("period", "item", "value")
    endpoints = {"first": F.min(sort_key), "last": F.max(sort_key)}
    return rows.groupBy("ask_key").agg(
        *[
            row[field].alias(f"{prefix}_{field}")
            for prefix, row in endpoints.items()
            for field in ("period", "value")
        ],
        count("*").alias("size"),
        min_by("item", struct(-F.round("value", 12), "item")).alias("best_item"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _format_answer(kind: QuestionKind) -> Column:
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(kind.sentence):
        parts += (
            [lit(literal), coalesce(_format_value(name, format_spec), lit("undefined"))]
            if name
            else [lit(literal)]
        )
    return concat(*parts)


def _format_value(name: str, format_spec: str) -> Column:
    """Format a column for the answer text. Values use the measure's unit unless ``format_spec`` is ``plain``."""
    if name.endswith("_period"):
        return (
            year(name).cast("string")
            if format_spec == "year"
            else formats.quarter_label(name)
        )
    if format_spec == "plain":
        return format_number(name, 2)
    if name.endswith("_value") or name in ("lowest", "highest"):
        value = F.abs(name) if format_spec == "unsigned" else col(name)
        dollars = concat(
            when(value < 0, "-$").otherwise("$"), format_number(F.abs(value), 0)
        )
        return when(col("measure").isin(*METRICS), dollars).otherwise(
            formats.percent_text(value)
        )
    return (
        translate(name, "_", " ")
        if name in ("measure", "macro")
        else col(name).cast("string")
    )
