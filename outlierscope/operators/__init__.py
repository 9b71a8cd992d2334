"""DataFrame-to-DataFrame operators: cleaning, features, clustering, scoring, sampling."""
