"""Layer models, quality suite, refresh and analytics built from the operators."""
