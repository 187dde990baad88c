"""Regular expressions the passenger features are defined by.

These are the exact patterns of the analysis (Java regex syntax, which agrees
with RE2 on all of them), kept together so every job and test uses the same
text.
"""

# A title: a run of ASCII letters followed by a dot, anywhere in the name.
TITLE = r"[A-Za-z]+\."
# The boys' title, searched anywhere in the name.
MASTER = r"Master\."
# A surname: the leading run of ASCII letters, vertical bars and apostrophes.
SURNAME = r"^[A-Za-z|']+"
# A ticket prefix: through the last slash that a run of letters or digits
# follows, that run included; otherwise the leading letters.
TICKET_PREFIX = r"^.+/([A-Za-z]+|\d+)|^[A-Za-z]+"
# A ticket that starts with an ASCII capital letter.
LEAD_UPPER = r"^[A-Z]"
# A ticket that starts with a digit.
LEAD_DIGIT = r"^[0-9]"
