"""News sentiment: labelling, text features, model selection, training and scoring."""
