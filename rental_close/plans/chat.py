"""Chat questions answered over the consolidated view.

Each free-text question is matched against a small table of question forms (in
Portuguese and English) with regular expressions that run inside Spark. A match
fixes a read-only query over the view: equality keys, a row filter, an order
and the view columns to show. Requests to change data are refused, as are
questions that need a column the view does not have.

Answers are joined per question form: the view is first reduced to the keys
actually asked about (a semi join with the distinct parameters), then each
question keeps its first rows in order, at most ``cap`` (the chat reply's
limit). The per-question cut is a window with a rank filter, which Spark runs
partly before the shuffle, so a question about a very large owner or city never
gathers all of its rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_close.functions.months import month_from_label
from rental_close.functions.text import pairs_text
from rental_close.plans.view import view_from_inputs
from rental_close.schemas import RATING
from rental_close.session import configure, work_dir
from rental_close.sources.tables import Inputs

CAP = 20
MONTH = r"([0-9]{4}-[0-9]{2})"

#: Words that ask to change data; such questions are refused.
WRITE_WORDS = r"\b(apague|apagar|delete|drop|remova|remover|insira|inserir|insert|atualize|" \
              r"atualizar|update|alter|altere|create|crie|truncate)\b"

NOT_UNDERSTOOD = "Não entendi a pergunta."
READ_ONLY = "Consulta não permitida: somente leitura."
NO_COLUMN = "Consulta não permitida: coluna não autorizada."
NO_ROWS = "Nenhum resultado encontrado."
MORE_ROWS = f"Há mais linhas; a lista mostra as primeiras {CAP}."


@dataclass(frozen=True)
class QuestionForm:
    """One question form: how to read its parameters and which query it asks."""

    intent: str
    pattern: str
    groups: tuple[str, ...]
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    order: tuple[tuple[str, str], ...]
    row_filter: str | None = None
    #: For questions that ask for one figure: its name, the value it adds up over all
    #: matching rows, and whether the mean is wanted.
    figure: tuple[str, str, bool] | None = None


FORMS = (
    QuestionForm("loss_in_city", r"(?iu)which properties in (.+?) lost money in " + MONTH,
                 ("city", "month"), ("city", "month"),
                 ("property_id", "owner_name", "city", "month", "net_revenue"),
                 (("net_revenue", "asc"), ("property_id", "asc")), "net_revenue < 0"),
    QuestionForm("gross_by_city", r"(?iu)faturamento bruto de (.+?) em " + MONTH,
                 ("city", "month"), ("city", "month"),
                 ("property_id", "owner_name", "month", "gross_revenue"),
                 (("gross_revenue", "desc"), ("property_id", "asc")),
                 figure=("gross_revenue", "gross_revenue", False)),
    QuestionForm("top_net", r"(?iu)top ([0-9]+) im[oó]veis por receita l[ií]quida em " + MONTH,
                 ("n", "month"), ("month",), ("property_id", "owner_name", "month", "net_revenue"),
                 (("net_revenue", "desc"), ("property_id", "asc"))),
    QuestionForm("negative_margin_region",
                 r"(?iu)margem abaixo de zero em " + MONTH + r" na regi[aã]o ([a-zçã]+)",
                 ("month", "region"), ("month", "region"),
                 ("property_id", "owner_name", "city", "region", "month", "margin_pct"),
                 (("margin_pct", "asc"), ("property_id", "asc")), "margin_pct < 0"),
    QuestionForm("region_net_between",
                 r"(?iu)receita l[ií]quida total do ([a-zçã]+) entre " + MONTH + " e " + MONTH,
                 ("region", "month_from", "month_to"), ("region", "month"),
                 ("property_id", "month", "net_revenue"),
                 (("month", "asc"), ("property_id", "asc")),
                 figure=("net_revenue", "net_revenue", False)),
    QuestionForm("cleaning_last_month",
                 r"(?iu)reclama[cç][oõ]es de limpeza .*?em (.+?) no [uú]ltimo m[eê]s",
                 ("city",), ("city", "month"), ("property_id", "month", "complaint_categories"),
                 (("property_id", "asc"),),
                 figure=("limpeza", "CAST(get_json_object(complaint_categories, '$.limpeza') AS BIGINT)", False)),
    QuestionForm("owner_low_rating",
                 r"(?iu)im[oó]veis de (.+?) com nota m[eé]dia menor que ([0-9]+(?:[.,][0-9]+)?)",
                 ("owner_name", "threshold"), ("owner_name",),
                 ("property_id", "owner_name", "month", "avg_rating"),
                 (("avg_rating", "asc"), ("month", "asc"), ("property_id", "asc")),
                 "avg_rating < threshold"),
    QuestionForm("unrated", r"(?iu)im[oó]veis sem avalia[cç][aã]o em " + MONTH,
                 ("month",), ("month",), ("property_id", "owner_name", "month"),
                 (("property_id", "asc"),),
                 "avg_rating IS NULL"),
    QuestionForm("occupancy_month", r"(?iu)ocupa[cç][aã]o m[eé]dia .*?" + MONTH,
                 ("month",), ("month",), ("property_id", "month", "occupied_days"),
                 (("property_id", "asc"),),
                 figure=("occupancy_pct", "occupied_days * 100 / CAST(30 AS DECIMAL(4,0))", True)),
)

#: Question forms that need a column outside the view (the status of a property).
UNAVAILABLE = (r"(?iu)im[oó]veis inativos com reservas",)


def _params(questions: DataFrame) -> DataFrame:
    """Questions with their matched form and parameters; the first matching form wins."""
    text = F.trim(F.col("question"))
    intent = F.when(F.lower(text).rlike(WRITE_WORDS), F.lit("write_request"))
    for pattern in UNAVAILABLE:
        intent = intent.when(text.rlike(pattern), F.lit("unavailable_column"))
    for form in FORMS:
        intent = intent.when(text.rlike(form.pattern), F.lit(form.intent))
    base = questions.select("question_id", "asked_at", "question",
                            text.alias("_t"), intent.alias("intent"))
    columns = {"city": None, "month": None, "region": None, "month_from": None,
               "month_to": None, "owner_name": None, "threshold": None, "n": None}
    for form in FORMS:
        is_form = F.col("intent") == form.intent
        for i, key in enumerate(form.groups, start=1):
            value = F.regexp_extract("_t", form.pattern, i)
            if key in ("month", "month_from", "month_to"):
                value = month_from_label(value)
            elif key == "region":
                value = F.initcap(value)
            elif key == "threshold":
                value = F.regexp_replace(value, ",", ".").try_cast(RATING)
            elif key == "n":
                value = value.try_cast("int")
            current = columns[key]
            columns[key] = F.when(is_form, value) if current is None else current.when(is_form, value)
    for key in columns:
        columns[key] = columns[key] if columns[key] is not None else F.lit(None)
    previous = F.add_months(F.trunc("asked_at", "MM"), -1)
    columns["month"] = F.when(F.col("intent") == "cleaning_last_month", previous).otherwise(
        columns["month"])
    return base.select("question_id", "question", "intent",
                       *[c.alias(k) for k, c in columns.items()])


def _order(form: QuestionForm) -> list[Column]:
    out = []
    for name, direction in form.order:
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def _answers(view: DataFrame, params: DataFrame, form: QuestionForm) -> DataFrame:
    """Answer lines of one form's questions.

    Equal questions are answered once: the view meets the distinct parameters, and the
    answers then go to all questions that have them.
    """
    asked = params.where(F.col("intent") == form.intent).withColumn(
        "ask", F.to_json(F.struct(*[F.col(g) for g in (*form.groups, "month") if g in params.columns])))
    wanted = asked.drop("question_id", "question").dropDuplicates(["ask"])
    if "month_from" in form.groups:
        wanted = wanted.withColumn("month", F.explode(F.sequence(
            F.least("month_from", "month_to"), F.greatest("month_from", "month_to"),
            F.expr("INTERVAL 1 MONTH"))))
    rows = view.where(F.col("month").isNotNull())
    found = _figure(rows, wanted, form) if form.figure else _list(rows, wanted, form)
    return asked.select("question_id", "ask").join(found, "ask").select("question_id", "row_no", "text")


def _figure(rows: DataFrame, wanted: DataFrame, form: QuestionForm) -> DataFrame:
    """One line per distinct question: the total or mean over all rows that match."""
    name, value, mean = form.figure
    totals = rows.groupBy(*form.keys).agg(F.sum(F.expr(value)).alias("total"),
                                          F.count(F.expr(value)).alias("values"),
                                          F.count("*").alias("rows"))
    found = wanted.select("ask", *form.keys).join(totals, list(form.keys)).groupBy("ask").agg(
        F.sum("total").alias("total"), F.sum("values").alias("values"), F.sum("rows").alias("rows"))
    figure = F.round(F.try_divide("total", "values"), 2) if mean else F.col("total")
    figure = F.coalesce(figure.cast("string"), F.lit("0"))
    return found.select("ask", F.lit(1).alias("row_no"),
                        F.concat(F.lit(f"{name}: "), figure, F.lit(", rows: "), F.col("rows")).alias("text"))


def _list(rows: DataFrame, wanted: DataFrame, form: QuestionForm) -> DataFrame:
    """The first rows per distinct question, and a last line where the reply's cap cut them."""
    joined = rows.join(wanted.select("ask", *form.keys, "threshold", "n"), list(form.keys))
    if form.row_filter:
        joined = joined.where(form.row_filter)
    ranked = joined.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("ask").orderBy(*_order(form))))
    types = {f.name: f.dataType for f in rows.schema.fields}
    # The literal bound comes first so Spark keeps only that many rows per question in each
    # task before the shuffle.
    kept = ranked.where(F.col("row_no") <= CAP + 1).where(
        F.col("row_no") <= F.coalesce("n", F.lit(CAP + 1)))
    line = pairs_text([(c, types[c]) for c in form.columns])
    return kept.select("ask", F.col("row_no").cast("int"),
                       F.when(F.col("row_no") > CAP, MORE_ROWS).otherwise(line).alias("text"))


def relevant_rows(view: DataFrame, params: DataFrame) -> DataFrame:
    """View rows any question could use: months asked about, or owners asked about.

    Both filters are equi-joins with the distinct asked values, which are as
    many as the questions at most.
    """
    months = params.where(F.col("month").isNotNull()).select("month")
    ranges = (params.where(F.col("month_from").isNotNull())
              .select(F.explode(F.sequence(F.least("month_from", "month_to"),
                                           F.greatest("month_from", "month_to"),
                                           F.expr("INTERVAL 1 MONTH"))).alias("month")))
    asked_months = months.unionByName(ranges).distinct().withColumn("_m", F.lit(True))
    asked_owners = (params.where(F.col("owner_name").isNotNull()).select("owner_name")
                    .distinct().withColumn("_o", F.lit(True)))
    rows = (view.where(F.col("month").isNotNull())
            .join(asked_months, "month", "left").join(asked_owners, "owner_name", "left"))
    return rows.where(F.col("_m") | F.col("_o")).select(*view.columns)


def answer_questions_of(questions: DataFrame, view: DataFrame) -> DataFrame:
    """One row per answer line, or one status row for a refused or empty answer.

    The view rows that any question can use are computed once and checkpointed
    (to the session's checkpoint folder), so the question forms share them
    instead of each rebuilding the view.
    """
    params = _params(questions).checkpoint()
    relevant = relevant_rows(view, params).checkpoint()
    answers = None
    for form in FORMS:
        part = _answers(relevant, params, form)
        answers = part if answers is None else answers.unionByName(part)
    answered = answers.select("question_id").distinct().withColumn("_has", F.lit(True))
    status = params.join(answered, "question_id", "left").select(
        "question_id", "question", "intent",
        F.when(F.col("intent").isNull(), "not_understood")
         .when(F.col("intent") == "write_request", "refused")
         .when(F.col("intent") == "unavailable_column", "refused")
         .when(F.col("_has"), "answered").otherwise("no_rows").alias("status"))
    messages = (status.where(F.col("status") != "answered")
                .select("question_id", "question", "intent", "status",
                        F.lit(None).cast("int").alias("row_no"),
                        F.when(F.col("status") == "not_understood", NOT_UNDERSTOOD)
                         .when(F.col("intent") == "write_request", READ_ONLY)
                         .when(F.col("intent") == "unavailable_column", NO_COLUMN)
                         .otherwise(NO_ROWS).alias("text")))
    lines = (answers.join(status.where(F.col("status") == "answered")
                          .select("question_id", "question", "intent", "status"), "question_id")
             .select("question_id", "question", "intent", "status", "row_no", "text"))
    return lines.unionByName(messages)


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """Answer every chat question over the consolidated view, capped for the chat."""
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    view = view_from_inputs(inputs, feedback_columns=("avg_rating", "complaint_categories"))
    return answer_questions_of(inputs.chat_questions, view)
