"""Reports on traffic, word lists, phrase feeds, policies, reviews, test suites and call timings."""
