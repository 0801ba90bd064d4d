"""Prompts, model calls and a deterministic stand-in model.

A live call goes through a caller-given backend inside ``mapInPandas``, one
backend per task.  Calls are paid and not deterministic, so callers store the
answers (keyed by document) before any reuse; a retried task repeats its
calls, which makes them at-least-once.

The stand-in answers from the text alone with built-in Spark functions: a
``Summary:`` line, the first 128 words on one line and, when a simple
"<word> <linking word> <word>" pattern matches, a ``Pairs:`` block with one
numbered ``(a)-[r]->(b)`` line per match.  It exercises the rest of the job
deterministically; it says nothing about a real model's extraction quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import first_words, py_strip

SYSTEM_PROMPT = (
    "You are a financial analyst who reads finance articles and reference pages closely "
    "and reports the concepts they discuss and how those concepts relate."
)

USER_PROMPT = (
    "Read the article below.\n"
    "First write a block that starts with the line 'Summary:' followed by a summary of the "
    "article in 128 words or fewer.\n"
    "Then leave one blank line and write a block that starts with the line 'Pairs:' followed by "
    "one relation per line between financial concepts of the article, each written exactly as "
    "(subject)-[relation]->(object), for example (currency)-[acts_as]->(medium_of_exchange).\n"
    "Article:\n"
)

# The stand-in's relation pattern: two words of four or more letters joined by
# one of these linking words, single spaces between.
STANDIN_PATTERN = r"(\p{L}{4,}) (is|was|are|with|from|for|by|of) (\p{L}{4,})"
STANDIN_SUMMARY_WORDS = 128


def prompt_messages(corpus: DataFrame, text: str = "text", keys=("fetch_id",)) -> DataFrame:
    """Two chat messages per document: a fixed system role, then the fixed
    request followed by the document's whole text, unchanged."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), F.concat(F.lit(USER_PROMPT), F.coalesce(F.col(text), F.lit(""))).alias("content")),
    )
    return corpus.select(*keys, messages.alias("messages"))


def standin_answer_expr(text: str = "text"):
    """The stand-in's answer and number of pairs, as column expressions."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.array_join(first_words(t, STANDIN_SUMMARY_WORDS), " ")
    # A match is "<word> <linking word> <word>" with single spaces and no
    # space inside a word, so splitting it on ' ' gives its three groups.
    matches = F.regexp_extract_all(t, F.lit(STANDIN_PATTERN), 0)
    lines = F.transform(
        matches,
        lambda m, i: F.concat(
            (i + 1).cast("string"),
            F.lit(". ("),
            F.split_part(m, F.lit(" "), F.lit(1)),
            F.lit(")-["),
            F.split_part(m, F.lit(" "), F.lit(2)),
            F.lit("]->("),
            F.split_part(m, F.lit(" "), F.lit(3)),
            F.lit(")"),
        ),
    )
    n = F.size(matches)
    answer = F.concat(
        F.lit("Summary:\n"),
        words,
        F.when(n > 0, F.concat(F.lit("\n\nPairs:\n"), F.array_join(lines, "\n"))).otherwise(F.lit("")),
    )
    return answer, n


def standin_answers(corpus: DataFrame, text: str = "text", keys=("fetch_id",)) -> DataFrame:
    answer, n = standin_answer_expr(text)
    return corpus.select(*keys, answer.alias("answer"), n.cast("int").alias("n_pairs"))


def complete(prompts: DataFrame, backend_factory, keys=("fetch_id",)) -> DataFrame:
    """Send each row's ``messages`` to a chat model and keep the stripped answer.

    ``backend_factory()`` is called once per task and returns
    ``call(messages) -> str``; an exception becomes the row's ``error``.
    """
    key_cols = list(keys)
    schema = ", ".join(f"{k} bigint" for k in key_cols) + ", answer string, error string"

    def run(batches):
        import pandas as pd

        call = backend_factory()
        for pdf in batches:
            answers, errors = [], []
            for messages in pdf["messages"]:
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                try:
                    answers.append(str(call(msgs)).strip())
                    errors.append(None)
                except Exception as e:
                    answers.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            out = pd.DataFrame({k: pdf[k] for k in key_cols})
            out["answer"] = answers
            out["error"] = errors
            yield out

    return prompts.select(*key_cols, "messages").mapInPandas(run, schema)


def openai_compatible_backend(model: str = "gpt-3.5-turbo", max_tokens: int = 1000, temperature: float = 0.8,
                              base_url_env: str = "LLM_BASE_URL", key_env: str = "LLM_API_KEY"):
    """A backend factory for an OpenAI-compatible chat endpoint over HTTP.

    The endpoint and key come from the executor's environment, never from
    code.  Uses only the standard library.
    """

    def factory():
        import json
        import os
        import urllib.request

        base = os.environ[base_url_env].rstrip("/")
        key = os.environ.get(key_env, "")

        def call(messages):
            body = json.dumps(
                {"model": model, "messages": messages, "max_tokens": max_tokens, "temperature": temperature}
            ).encode("utf-8")
            req = urllib.request.Request(
                f"{base}/chat/completions",
                data=body,
                headers={"Content-Type": "application/json", "Authorization": f"Bearer {key}"},
            )
            with urllib.request.urlopen(req, timeout=120) as resp:
                data = json.loads(resp.read().decode("utf-8"))
            return data["choices"][0]["message"]["content"]

        return call

    return factory


__all__ = ["prompt_messages", "standin_answers", "complete", "py_strip"]
