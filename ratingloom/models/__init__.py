"""Rating models: a global mean with movie and user effects, plus factors for the residuals."""
