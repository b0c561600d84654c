"""Keyword lexicons for emotion and root-cause theme tagging.

Matching is on exact lower-case tokens: no stemming, so "crowded" is a
Frustration word but does not hit the Logistics word "crowd".
"""

from __future__ import annotations

# Emotion label -> keywords. Ties between labels go to the alphabetically
# first label, so the order here does not matter.
EMOTION_WORDS: dict[str, list[str]] = {
    "Joy": ["best", "creative", "engaging", "excellent", "fantastic", "fun", "loved", "stimulating"],
    "Trust": ["constructive", "efficient", "helpful", "insightful", "managed", "organized", "smooth"],
    "Frustration": ["crowded", "delay", "issue", "late", "poor", "problem", "slow"],
    "Anger": ["annoyed", "bad", "disappointed", "unfair", "waste", "worst"],
    "Fear": ["confusing", "difficult", "hard", "stress", "stressed", "unclear"],
}
NO_EMOTION = "Neutral"

# Theme label -> keywords, in reporting order: a text's themes are listed
# in this order.
THEME_WORDS: dict[str, list[str]] = {
    "Logistics": ["crowd", "logistics", "management", "room", "seat", "venue"],
    "Mentorship": ["guidance", "helpful", "mentor", "mentors", "support"],
    "Scheduling": ["delay", "late", "schedule", "time", "timing"],
    "Judging": ["evaluation", "feedback", "judge", "judges", "score"],
    "Registration": ["process", "queue", "register", "registration"],
    "Networking": ["connect", "interaction", "network", "opportunities"],
}
NO_THEME = "General"

CONFIDENCE_BANDS = ["Low", "Medium", "High"]
