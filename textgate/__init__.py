"""Screen tables and streams of prompts against lists of prohibited words."""

import sys

from pyspark import cloudpickle

from textgate.errors import ConfigurationError, WordListError
from textgate.functions.matching import ListMatcher, Matcher
from textgate.operators.gate import Behaviour, gate, with_blocked_arguments
from textgate.operators.phrase_join import phrase_hits, screen_join
from textgate.operators.policies import Policy, PolicySet, apply_policies
from textgate.operators.screen import (
    flag,
    flag_json,
    keep_blocked,
    keep_clean,
    list_matrix,
)

__all__ = [
    "Behaviour",
    "ConfigurationError",
    "ListMatcher",
    "Matcher",
    "Policy",
    "PolicySet",
    "WordListError",
    "apply_policies",
    "flag",
    "flag_json",
    "gate",
    "keep_blocked",
    "keep_clean",
    "list_matrix",
    "phrase_hits",
    "screen_join",
    "with_blocked_arguments",
]

# Pickle helpers by value so they ship with each task and the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
