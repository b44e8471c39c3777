"""Matrix factorization: the model, two training algorithms, and scoring."""
