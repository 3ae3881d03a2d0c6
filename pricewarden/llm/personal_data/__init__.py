"""Finding and redacting personal data by weak supervision, in built-in functions only.

E-mail addresses, IP addresses, card numbers and international phone numbers follow fixed rules.
For everything less certain, broad patterns propose candidates (``kinds``), and regex, gazetteer and
context labelers vote on each (``labelers``). Expectation-maximisation estimates from their
agreement how reliable each labeler is, and its soft labels train the classifier that decides
(``model``). That also sees a span's shape and the words around it, and so finds spans of which no
labeler knows. No labelled example is needed.
"""

from pricewarden.llm.personal_data.model import SpanModel, fit_span_model
from pricewarden.llm.personal_data.spans import redact, with_personal_spans

__all__ = ["SpanModel", "fit_span_model", "redact", "with_personal_spans"]
