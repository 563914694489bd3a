"""Request routing, cited answers and consolidated replies.

Routing finds a customer name in each request by an exact equi-join: every
word-aligned substring of the request, up to the longest name's word count,
is a candidate key joined to the distinct subscriber names. No request is
compared with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.operators.common import first_per_key_window
from supportlens.operators.inference import Backend, batch_infer

WORD = r"[\p{L}\p{N}]+"
PIECES = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"

# Words in a request that call for the order-lookup specialist.
LOOKUP_CUES = ("order history", "eligible", "return")


def word_spans(texts: DataFrame, text: str, max_words: int) -> DataFrame:
    """Adds ``cand``: one row for every substring running from the start of a word to the
    end of a word less than ``max_words`` words later, separators kept as written."""
    # Generators of one row: inside the lambdas below, a text would be cut anew for each word.
    cut = texts.select("*", F.explode(F.array(F.regexp_extract_all(text, F.lit(PIECES), 1))).alias("_pieces"))
    places = F.filter(
        F.transform("_pieces", lambda p, i: F.when(p.rlike("^" + WORD + "$"), i + 1)),
        lambda i: i.isNotNull())
    cut = cut.select("*", F.explode(F.array(places)).alias("_words"))
    n = F.size("_words")
    spans = F.flatten(F.transform("_words", lambda start, wi: F.transform(
        F.sequence(F.lit(0), F.greatest(F.least(F.lit(max_words), n - wi) - 1, F.lit(0))),
        lambda m: F.array_join(
            F.slice("_pieces", start, F.element_at("_words", wi + m + 1) - start + 1), ""))))
    return cut.select(*texts.columns, F.explode(F.array_distinct(spans)).alias("cand"))


def route_requests(requests: DataFrame, subscribers: DataFrame, key: str = "trace_id",
                   text: str = "text") -> DataFrame:
    """Route each request to 'lookup' (a customer name is found and the text
    asks about order history, eligibility or a return) or 'knowledge'.

    The customer name is the longest subscriber full name found in the text
    as whole words (exact case and form; ties: smallest in byte order).
    """
    names = subscribers.select(F.col("full_name").alias("cand")).where(
        F.col("cand").isNotNull()).distinct()
    # The longest name's word count bounds the candidate spans; one number.
    max_words = names.agg(F.max(F.size(F.regexp_extract_all(
        "cand", F.lit("(" + WORD + ")"), 1)))).first()[0] or 0
    # Requests repeat; each distinct text is matched once and joined back.
    texts = requests.select(F.coalesce(F.col(text), F.lit("")).alias("_text")).distinct()
    found = word_spans(texts, "_text", max_words).join(names, "cand").select("_text", "cand", F.length("cand").alias("_len"))
    best = first_per_key_window(found, ["_text"], [F.col("_len").desc(), F.col("cand").asc()])
    cue = F.lit(False)
    for word in LOOKUP_CUES:
        cue = cue | F.lower(F.col(text)).contains(word)
    routed = requests.select(key, text, F.coalesce(F.col(text), F.lit("")).alias("_text")).join(
        best.select("_text", F.col("cand").alias("customer_name")), "_text", "left")
    return routed.select(
        key,
        F.when(F.col("customer_name").isNotNull() & F.coalesce(cue, F.lit(False)), F.lit("lookup"))
        .otherwise(F.lit("knowledge")).alias("route"),
        "customer_name")


def history_rows_per_name(interactions: DataFrame) -> DataFrame:
    """How many rows the order-history lookup returns for each stored name:
    its distinct issue categories, a null category counting as one."""
    return interactions.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.countDistinct(F.struct("issue_category")).cast("int").alias("history_rows"))


def extractive_answer(question: Column, chunk_texts: Column, citations: Column) -> Column:
    """Offline answer: the cited chunk sharing most tokens with the question,
    quoted with its id. A stand-in for an answering model."""
    q = F.array_distinct(F.regexp_extract_all(F.lower(question), F.lit("(" + WORD + ")"), 1))
    scored = F.transform(chunk_texts, lambda t, i: F.struct(
        F.size(F.array_intersect(F.split(t, " "), q)).alias("overlap"), (-i).alias("neg_pos"),
        i.alias("pos")))
    best = F.array_max(scored)["pos"]
    return F.concat(F.lit("From "), F.element_at(citations, best + 1), F.lit(": "),
                    F.element_at(chunk_texts, best + 1))


ANSWER_INSTRUCTION = ("Answer the customer's question using only the numbered sources and cite "
                      "them by id.\n")


def cited_answers(questions: DataFrame, top_chunks: DataFrame, chunks: DataFrame,
                  key: str = "trace_id", answerer: Backend | None = None,
                  store: str | None = None) -> DataFrame:
    """Per question: cited chunk ids (best first), whether it abstained, and
    an answer written from the question and the cited chunks (null when
    nothing was retrieved).

    The default answer quotes the cited chunk sharing most tokens with the
    question. With an ``answerer`` backend, a prompt of the question and the
    cited chunks is sent once per distinct prompt; abstained questions are
    never sent.
    """
    cited = top_chunks.join(chunks.select("chunk_id", "text"), "chunk_id").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "text"))).alias("_c"))
    joined = questions.join(cited, key, "left")
    citations = F.coalesce(F.transform("_c", lambda c: c["chunk_id"]), F.array().cast("array<string>"))
    texts = F.transform("_c", lambda c: c["text"])
    abstained = F.size(citations) == 0
    if answerer is None:
        return joined.select(
            key, "question", citations.alias("citations"), abstained.alias("abstained"),
            F.when(~abstained, extractive_answer(F.col("question"), texts, citations)).alias("answer"))
    sources = F.array_join(F.transform("_c", lambda c: F.concat(
        F.lit("["), c["chunk_id"], F.lit("] "), c["text"])), "\n")
    prompt = F.when(~abstained, F.concat(F.lit(ANSWER_INSTRUCTION), sources,
                                         F.lit("\nQuestion: "), F.col("question")))
    asked = batch_infer(joined.select(key, "question", "_c", prompt.alias("_prompt")), "_prompt",
                        answerer, store, "answer", "_error")
    return asked.select(key, "question", citations.alias("citations"), abstained.alias("abstained"),
                        "answer")


def consolidated_answers(routed: DataFrame, answers: DataFrame, history: DataFrame,
                         key: str = "trace_id") -> DataFrame:
    """One response per request from the specialist its route names.

    ``answers`` need only hold the knowledge requests. Each route is joined with its own
    specialist's results, so requests without a customer name never meet on it.
    """
    is_lookup = F.col("route") == "lookup"
    found = routed.where(is_lookup).join(history.withColumnRenamed("name", "customer_name"), "customer_name", "left")
    rows = F.coalesce(F.col("history_rows"), F.lit(0)).cast("int")
    none = F.array().cast("array<string>")
    reply = F.concat(F.lit("Order history for "), F.col("customer_name"), F.lit(": "), rows.cast("string"),
                     F.lit(" issue categories on record."))
    lookups = found.select(key, "route", "customer_name", rows.alias("history_rows"), none.alias("citations"),
                           reply.alias("response"))
    told = routed.where(~is_lookup).join(answers.select(key, "citations", "answer"), key, "left")
    return lookups.unionByName(told.select(
        key, "route", "customer_name", F.lit(None).cast("int").alias("history_rows"),
        F.coalesce("citations", none).alias("citations"), F.col("answer").alias("response")))
