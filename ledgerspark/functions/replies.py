"""Repair and validate free-text model replies that should hold one JSON object.

Model output arrives wrapped in prose or code fences, single-quoted, truncated
or with chatter. Spark's JSON readers are lenient in ways that matter here
(they accept text after the object and refuse or merge repeated keys), so the
parse runs in Arrow-batched pandas UDFs with Python's ``json`` module: one
object exactly, the last of repeated keys wins, NaN and Infinity refused.
Everything around the parse (choosing replies, joins, fallbacks) is Spark.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.schemas import LINE_ITEMS
from ledgerspark.session import ship_package

_PLAIN_DECIMAL = re.compile(r"[-+]?(?:\d+\.?\d*|\.\d+)")
REFUSAL = "I don't know"


def _refuse_constant(name):
    raise ValueError(f"not a JSON number: {name}")


def candidate(text: str) -> str:
    """From the first '{' to the last '}' inclusive, else the whole text."""
    start, end = text.find("{"), text.rfind("}")
    if start != -1 and end > start:
        return text[start:end + 1]
    return text


def _load(text: str):
    """The JSON value in ``text``; ValueError for anything that can't be stored, such as half a surrogate pair."""
    try:
        value = json.loads(text, parse_constant=_refuse_constant)
        if "\\u" in text:
            json.dumps(value, ensure_ascii=False).encode("utf-8")
    except UnicodeEncodeError:
        raise ValueError("a string holds half a surrogate pair") from None
    except RecursionError:
        raise ValueError("nested too deeply") from None
    return value


def parse_object(text: str):
    """The JSON object in ``text`` (single quotes repaired on failure), or an error string."""
    cand = candidate(text)
    try:
        value = _load(cand)
        if isinstance(value, dict):
            return value
    except ValueError:
        pass
    try:
        value = _load(cand.replace("'", '"'))
    except ValueError as exc:
        return f"not valid JSON: {exc}"
    if not isinstance(value, dict):
        return "JSON is not an object"
    return value


def as_number(value):
    """A JSON number (not a boolean) or a string of a plain decimal number, as float; else None.

    Numbers too large for a double are no amounts, so they give None too.
    """
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    if isinstance(value, str) and not _PLAIN_DECIMAL.fullmatch(value):
        return None
    try:
        number = float(value)
    except OverflowError:
        return None
    return number if math.isfinite(number) else None


def validate_invoice(obj: dict):
    """(reason, record): reason is None when the object is a valid invoice."""
    for key in ("vendor", "invoice_number", "invoice_date", "currency"):
        if key not in obj:
            return f"missing field {key}", None
        if not isinstance(obj[key], str):
            return f"field {key} is not a string", None
    if "total_amount" not in obj:
        return "missing field total_amount", None
    total = as_number(obj["total_amount"])
    if total is None:
        return "field total_amount is not a number", None
    items = obj.get("line_items")
    if not isinstance(items, list):
        return "field line_items is not a list", None
    parsed = []
    for n, item in enumerate(items):
        if not isinstance(item, dict):
            return f"line item {n} is not an object", None
        desc = item.get("description")
        if not isinstance(desc, str):
            return f"line item {n} has no string description", None
        amount = as_number(item.get("amount"))
        if amount is None:
            return f"line item {n} has no numeric amount", None
        parsed.append({"description": desc, "amount": amount})
    record = {k: obj[k] for k in ("vendor", "invoice_number", "invoice_date", "currency")}
    record["total_amount"] = total
    record["line_items"] = parsed
    return None, record


INVOICE_CHECK = T.StructType([
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("invalid_reason", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("line_items", LINE_ITEMS),
])

_EMPTY = {"vendor": None, "invoice_number": None, "invoice_date": None,
          "total_amount": None, "currency": None, "line_items": None}


def check_invoice_reply(reply, error) -> dict:
    if error is not None and not (isinstance(error, float) and pd.isna(error)):
        return {"is_valid": False, "invalid_reason": f"model call failed: {error}", **_EMPTY}
    if reply is None or (isinstance(reply, float) and pd.isna(reply)):
        return {"is_valid": False, "invalid_reason": "no reply", **_EMPTY}
    obj = parse_object(reply)
    if isinstance(obj, str):
        return {"is_valid": False, "invalid_reason": obj, **_EMPTY}
    reason, record = validate_invoice(obj)
    if reason is not None:
        return {"is_valid": False, "invalid_reason": reason, **_EMPTY}
    return {"is_valid": True, "invalid_reason": None, **record}


@F.pandas_udf(INVOICE_CHECK)
def _invoice_reply_udf(reply: pd.Series, error: pd.Series) -> pd.DataFrame:
    rows = [check_invoice_reply(r, e) for r, e in zip(reply, error)]
    return pd.DataFrame(rows, columns=[f.name for f in INVOICE_CHECK.fields])


def invoice_reply(reply: Column | str, error: Column | str) -> Column:
    """STRUCT(is_valid, invalid_reason, invoice fields) of a raw extraction reply."""
    ship_package()
    return _invoice_reply_udf(F.col(reply) if isinstance(reply, str) else reply,
                              F.col(error) if isinstance(error, str) else error)


ANSWER_CHECK = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("answer", T.StringType()),
    T.StructField("sources", T.ArrayType(T.StringType())),
])


def _source_text(value) -> str:
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def check_answer_reply(reply, error) -> dict:
    refused = {"parsed": False, "answer": REFUSAL, "sources": []}
    if error is not None and not (isinstance(error, float) and pd.isna(error)):
        return refused
    if reply is None or (isinstance(reply, float) and pd.isna(reply)):
        return refused
    obj = parse_object(reply)
    if isinstance(obj, str):
        return refused
    answer = obj.get("answer")
    sources = obj.get("sources")
    try:
        texts = [_source_text(s) for s in sources if s] if isinstance(sources, list) else []
    except RecursionError:
        return refused
    return {"parsed": True, "answer": answer if isinstance(answer, str) else REFUSAL, "sources": texts}


@F.pandas_udf(ANSWER_CHECK)
def _answer_reply_udf(reply: pd.Series, error: pd.Series) -> pd.DataFrame:
    rows = [check_answer_reply(r, e) for r, e in zip(reply, error)]
    return pd.DataFrame(rows, columns=[f.name for f in ANSWER_CHECK.fields])


def answer_reply(reply: Column | str, error: Column | str) -> Column:
    """STRUCT(parsed, answer, sources) of a raw question-answering reply."""
    ship_package()
    return _answer_reply_udf(F.col(reply) if isinstance(reply, str) else reply,
                             F.col(error) if isinstance(error, str) else error)


LABEL_ITEMS = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("items", LINE_ITEMS),
])


def check_label_items(text) -> dict:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return {"parsed": False, "items": []}
    try:
        value = _load(text)
    except ValueError:
        return {"parsed": False, "items": []}
    if not isinstance(value, list):
        return {"parsed": False, "items": []}
    items = []
    for item in value:
        if not isinstance(item, dict):
            return {"parsed": False, "items": []}
        desc, amount = item.get("description"), item.get("amount")
        if not isinstance(desc, str) or isinstance(amount, str) or as_number(amount) is None:
            return {"parsed": False, "items": []}
        items.append({"description": desc, "amount": as_number(amount)})
    return {"parsed": True, "items": items}


@F.pandas_udf(LABEL_ITEMS)
def _label_items_udf(text: pd.Series) -> pd.DataFrame:
    rows = [check_label_items(t) for t in text]
    return pd.DataFrame(rows, columns=["parsed", "items"])


def label_items(text: Column | str) -> Column:
    """STRUCT(parsed, items) of a hand-entered JSON list of line items."""
    ship_package()
    return _label_items_udf(F.col(text) if isinstance(text, str) else text)
