"""Domain constants for the activity log: pages, subscription levels, features and targets."""

# Values of the log's ``page`` column that drive labels and features.
PLAY = "NextSong"
CANCELLATION = "Cancellation Confirmation"
UPGRADE = "Submit Upgrade"
DOWNGRADE = "Submit Downgrade"
ACTION_PAGES = {
    "add_friend": "Add Friend",
    "add_to_playlist": "Add to Playlist",
    "thumbs_down": "Thumbs Down",
    "thumbs_up": "Thumbs Up",
}

# Decision -> (offer page, confirmation page).
DECISION_PAGES = {
    "upgrade": ("Upgrade", UPGRADE),
    "downgrade": ("Downgrade", DOWNGRADE),
    "cancel": ("Cancel", CANCELLATION),
}

# Values of the log's ``level`` column.
FREE = "free"
PAID = "paid"

# Numeric user features, in feature vector order.
MEASURES = ("hours", *ACTION_PAGES, "tenure_days")

# Target variables: cancelling the service and leaving the paid tier.
TARGETS = ("churn", "downgrade")

# Default seed for all splits, samples and models.
SEED = 139
