"""The sentiment model: vocabulary, Naive Bayes, evaluation and ratings."""
