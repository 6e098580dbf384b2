"""Models of the paragraph-term matrix: topic modelling, hard clustering and latent semantic analysis."""
