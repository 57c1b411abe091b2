"""Models trained on the order history and the stock ledger.

Predictive models are fitted only on rows before a cutoff date, so later rows can serve as a
holdout set without data leakage.
"""
