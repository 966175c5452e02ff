-- A relation of confusion matrices with the rates that alerts are judged by.
SELECT *, {{share tp / (tp + fp)}} AS "precision", {{share tp / (tp + fn)}} AS recall,
    {{share fp / (fp + tn)}} AS false_positive_rate
FROM @
