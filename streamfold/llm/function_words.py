"""Very common words by language: they carry grammar, not content."""

# The most frequent articles, prepositions, pronouns, conjunctions and auxiliaries.
FUNCTION_WORDS = {
    "en": "a an and are as at be but by for from has have he her his i in is it its not of on or she that the "
          "their they this to was we were which will with you",
    "fr": "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas "
          "pour qui que sa se ses son sur un une vous",
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im "
          "in ist mit nicht noch sich sie sind so und von war wie wir zu zum zur",
    "es": "al como con de del el ella en entre es esta este fue ha la las lo los más no nos o para pero por que se "
          "sin su sus un una y yo",
}
