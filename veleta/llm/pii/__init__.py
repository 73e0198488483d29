"""Detection and redaction of personally identifiable information (PII).

Strict patterns produce the baseline detections. Loose patterns generate many more overlapping
candidate spans, which gradient-boosted trees classify by their format and surrounding words.
"""
