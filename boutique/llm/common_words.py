"""Common words of English, French, German and Spanish, which running text is full of."""

ENGLISH = "a an and are as at be but by for from had has have he her his in is it not of on or she that the they this to was were which will with you"
FRENCH = "au aux avec ce ces dans de des du elle en est et il ils la le les mais ne nous ou par pas pour que qui sa se son sur un une vous"
GERMAN = "als am auch auf aus bei das dem den der des die ein eine einer er es für hat ich im in ist mit nicht sich sie sind und von war wie zu zum"
SPANISH = "al con de del el ella en es esta ha la las lo los más mi no nos o para pero por que se sin sobre su sus un una y ya"

COMMON_WORDS = frozenset(" ".join((ENGLISH, FRENCH, GERMAN, SPANISH)).split())
