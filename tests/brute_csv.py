"""A plain-Python reading of the CSV drop rules, used to check the Spark loads."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

KINDS = {
    "customers_": ("customers", [("customer_id", "int", True), ("full_name", "str", False),
                                 ("region", "str", False), ("income", "money", False),
                                 ("signup_date", "date", False)]),
    "accounts_": ("accounts", [("account_id", "int", True), ("customer_id", "int", False),
                               ("account_type", ("savings", "checking", "credit"), True),
                               ("credit_limit", "money", False), ("opened_date", "date", False)]),
    "transactions_": ("transactions", [("transaction_id", "int", True), ("account_id", "int", False),
                                       ("transaction_date", "ts", False), ("amount", "money", False),
                                       ("merchant_category", "str", False),
                                       ("transaction_type", ("purchase", "transfer", "withdrawal",
                                                             "payment", "deposit"), False)]),
    "loans_": ("loans", [("loan_id", "int", True), ("customer_id", "int", False),
                         ("loan_amount", "money", False), ("interest_rate", "rate", False),
                         ("issue_date", "date", False), ("due_date", "date", False),
                         ("status", ("current", "paid", "defaulted"), False)]),
}


def split_fields(line: str):
    """Fields of a line, or None when a quoted field is not closed properly."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            if j < n and line[j] != ",":
                return None
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            tok = line[i:j]
            out.append(tok if tok != "" else None)
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


def parse(value: str, kind):
    """(ok, typed value) for a non-empty field."""
    if kind == "int":
        if not re.fullmatch(r"-?[0-9]+", value) or not -2**63 <= int(value) < 2**63:
            return False, None
        return True, int(value)
    if kind in ("money", "rate"):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value):
            return False, None
        try:
            d = Decimal(value)
        except InvalidOperation:
            return False, None
        limit = Decimal(10) ** (10 if kind == "money" else 3)
        return (abs(d) < limit), d.quantize(Decimal("0.01"))
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    if kind == "ts":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value):
            return False, None
        try:
            return True, dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    if isinstance(kind, tuple):
        v = value.strip().lower()
        return v in kind, v
    return True, value


def load(rows):
    """rows: (file_name, line_no, line). Returns (accepted, rejected) where
    accepted maps (file, line_no) -> tuple of typed values."""
    headers = {}
    for f, no, line in rows:
        if no == 1:
            headers[f] = split_fields(line[:-1] if line.endswith("\r") else line)
    accepted, rejected = {}, set()
    for f, no, line in rows:
        if no == 1:
            continue
        kind = next((v for p, v in KINDS.items() if f.startswith(p)), None)
        if kind is None:
            rejected.add((f, no))
            continue
        name, cols = kind
        text = line[:-1] if line.endswith("\r") else line
        header = headers.get(f)
        n_header = len(header) if header is not None else None
        fields = split_fields(text)
        allowed = {len(cols)} | ({len(cols) - 1} if name == "loans" else set())
        if text.strip() == "" or n_header not in allowed or fields is None or len(fields) != n_header:
            rejected.add((f, no))
            continue
        vals, ok = [], True
        for i, (c, kind_, required) in enumerate(cols):
            if i >= n_header:
                vals.append("current")
                continue
            v = fields[i]
            if v is None:
                if required:
                    ok = False
                vals.append(None)
                continue
            good, typed = parse(v, kind_)
            ok = ok and good
            vals.append(typed)
        if ok:
            accepted[(f, no)] = tuple(vals)
        else:
            rejected.add((f, no))
    return accepted, rejected
